"""Relational sink: batched, retried, all-or-nothing merge per batch.

Executors write the batch into a staging table in parallel with JDBC batches
of at most 1,000 rows. The driver then opens one transaction that checks the
ledger of (query id, table, batch id), merges staging into the target on its
key, records the batch in the ledger and commits. A failed attempt rolls back
and is retried (5 times by default); a batch id already in the ledger is
skipped, so a replay after a restart writes nothing twice.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

BATCH_ROWS = 1000
RETRIES = 5


@dataclass
class JdbcTarget:
    url: str
    table: str
    key: Sequence[str]
    properties: dict[str, str]
    ledger_table: str = "sink_batch_ledger"

    @property
    def staging_table(self) -> str:
        return f"{self.table}_staging"


def merge_statement(target: JdbcTarget, columns: Sequence[str]) -> str:
    """Standard SQL MERGE of the staging table into the target on its key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in target.key)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in target.key)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target.table} t USING {target.staging_table} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def _connection(df: DataFrame, target: JdbcTarget):
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        if k not in ("driver", "batchsize"):
            props.setProperty(k, v)
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def write_batch(
    df: DataFrame,
    target: JdbcTarget,
    query_id: str,
    batch_id: int,
    retries: int = RETRIES,
    backoff_seconds: float = 0.2,
) -> bool:
    """Merge one batch into the target exactly once; True when this call committed it."""
    props = dict(target.properties)
    props["batchsize"] = str(BATCH_ROWS)
    columns = df.columns
    attempt = 0
    while True:
        try:
            df.write.mode("overwrite").jdbc(target.url, target.staging_table, properties=props)
            conn = _connection(df, target)
            try:
                conn.setAutoCommit(False)
                check = conn.prepareStatement(
                    f"SELECT COUNT(*) FROM {target.ledger_table} WHERE query_id = ? AND table_name = ? AND batch_id = ?"
                )
                check.setString(1, query_id)
                check.setString(2, target.table)
                check.setLong(3, int(batch_id))
                result = check.executeQuery()
                result.next()
                if result.getLong(1) > 0:
                    conn.rollback()
                    return False
                conn.createStatement().executeUpdate(merge_statement(target, columns))
                record = conn.prepareStatement(
                    f"INSERT INTO {target.ledger_table} (query_id, table_name, batch_id) VALUES (?, ?, ?)"
                )
                record.setString(1, query_id)
                record.setString(2, target.table)
                record.setLong(3, int(batch_id))
                record.executeUpdate()
                conn.commit()
                return True
            except Exception:
                conn.rollback()
                raise
            finally:
                conn.close()
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(backoff_seconds * attempt)
