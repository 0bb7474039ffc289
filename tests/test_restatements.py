from salesboard.plans.aggregation import city_running_totals
from salesboard.operators.leaderboard import changed_places


def test_swapped_versions_swap_old_and_new(spark):
    old = spark.createDataFrame([("a", 5), ("b", None), ("c", 3), ("d", 1)], "name string, total_amount int")
    new = spark.createDataFrame([("a", 5), ("b", None), ("c", 7), ("e", 1)], "name string, total_amount int")
    rows = {tuple(r) for r in changed_places(old, new, "name").select("board_key", "old_position", "new_position", "old_total", "new_total").collect()}
    assert rows == {("a", 2, 3, 5, 5), ("c", 3, 2, 3, 7), ("d", 4, None, 1, None), ("e", None, 4, None, 1)}
    back = {tuple(r) for r in changed_places(new, old, "name").select("board_key", "new_position", "old_position", "new_total", "old_total").collect()}
    assert back == rows
    assert changed_places(old, old, "name").count() == 0
