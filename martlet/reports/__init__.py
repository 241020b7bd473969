"""Business reports, dashboard datasets and the jobs that publish them."""
