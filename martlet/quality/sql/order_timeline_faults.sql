-- uses: dim_orders_context
WITH orders (order_id, order_status, purchased, approved, shipped, delivered, estimated) AS (
    FROM dim_orders_context
), checks AS (
    SELECT order_id, order_status,
        purchased IS NULL AS no_purchase_time,
        approved < purchased AS approved_before_purchase,
        estimated::DATE < purchased::DATE AS promised_before_purchase,
        shipped < purchased OR shipped < approved AS shipped_too_early,
        delivered < purchased OR delivered < approved OR delivered < shipped AS delivered_too_early,
        order_status = 'delivered' AND delivered IS NULL AS delivered_without_time,
        order_status IN ('canceled', 'unavailable') AND delivered IS NOT NULL
            AS called_off_yet_delivered
    FROM orders
)
SELECT order_id, fault, order_status
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (order_id, order_status)) INTO NAME fault VALUE applies)
WHERE applies
