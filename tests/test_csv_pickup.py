import os

from salesboard.streaming import csv_files


def test_drops_are_landed_once_and_moved(spark, scratch_dir):
    # Made-up files: a good one, one with a broken line, one of another kind, and one under the first one's name.
    good, broken = "seller_id,sale_id,city_id,sale_amount\n7,1,3,2.5\n", "sale_id,seller_id,city_id,sale_amount\n1,7,3\n"
    inbox, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("drops/inbox", "out", "checkpoint"))
    drops = spark.createDataFrame([(1, "a/x.csv", good), (2, "a/y.csv", broken), (3, "a/z.txt", good), (4, "a/x.csv", good)], "drop_id long, file_path string, content string")
    csv_files.stage_drops(drops, inbox)
    os.makedirs(f"{inbox}/more")
    with open(f"{inbox}/more/5__plain.csv", "w") as file:
        file.write(good)
    for _ in range(2):
        csv_files.start_csv_stream(spark, inbox, out, checkpoint, 2, {"availableNow": True}).awaitTermination()
    landed = csv_files.landed_drops(spark, out).collect()
    assert sorted((r.drop_id, r.line_no, r.seller_id, r.sale_amount) for r in landed) == [(k, 1, "7", 2.5) for k in (1, 4, 5)]
    moved = {name: sorted(x.split("=")[-1] for x in os.listdir(f"{scratch_dir}/drops/{name}") if not x.startswith(".")) for name in ("finished", "error")}
    assert moved == {"finished": ["1__x.csv", "4__x.csv", "5__plain.csv"], "error": ["2__y.csv"]}
