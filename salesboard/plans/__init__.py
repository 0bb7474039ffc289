"""Query plans over a folder of landed tables.

Each public function takes (spark, data_dir) and returns a DataFrame; the
README lists them by purpose.
"""
