"""Analytics jobs checked against brute force, exact counts, or their baselines."""

from pyspark.sql import functions as F

from shelfwise import jobs


def test_approx_reach_and_quantiles_within_bounds(spark, small):
    exact = {r.campaign_id: r.total_campaign_customers for r in jobs.campaign_customer_metrics(spark, small).collect()}
    approx = {r.campaign_id: r.approx_customers for r in jobs.approx_campaign_reach(spark, small).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    orders = jobs.silver_orders(spark, small)
    amounts = {}
    for r in orders.select("store_id", F.col("total_amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.store_id, []).append(r.a)
    for r in jobs.approx_order_value_quantiles(spark, small).collect():
        vals = sorted(amounts[r.store_id])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vals if x <= v)
            assert (q - 0.01) * n <= below <= (q + 0.01) * n + 1 and vals[0] <= v <= vals[-1]
