"""salesboard: sales analytics on Spark.

Lands sales from CSV drops and a JSON topic, keeps city names and seller
targets as arrival-ordered changelogs, enriches every sale with the city
name and target known when it arrived, reduces sales in tumbling arrival
windows by city and by seller, and maintains replay-safe running totals
that back two leaderboards.

Everything is expressed with Spark DataFrames, built-in SQL functions and
Structured Streaming, so the same code runs in batch and per micro-batch.
"""

PENDING_CITY = "Pending..."
DEFAULT_WINDOW_SECONDS = 30

__all__ = ["PENDING_CITY", "DEFAULT_WINDOW_SECONDS"]
