-- uses: dim_orders_context
SELECT date_trunc('month', bought)::TIMESTAMP AS month,
    count(*) AS orders,
    count(confirmed) AS approved,
    count(confirmed) FILTER (sent IS NOT NULL) AS shipped,
    count(confirmed) FILTER (sent IS NOT NULL AND arrived IS NOT NULL) AS delivered,
    count(*) FILTER (status = 'canceled') AS canceled,
    avg(epoch(confirmed - bought) / 3600) FILTER (confirmed >= bought) AS hours_to_approve,
    avg(epoch(sent - confirmed) / 3600) FILTER (sent >= confirmed) AS hours_to_ship,
    avg(epoch(arrived - sent) / 3600) FILTER (arrived >= sent) AS hours_to_deliver
FROM dim_orders_context AS o (order_id, status, bought, confirmed, sent, arrived, promised)
GROUP BY month
