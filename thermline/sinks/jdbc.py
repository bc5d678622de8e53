"""Keeping a database table of latest values current with JDBC.

Each micro-batch is reduced to one row per key (the last arrival), written
in parallel by the executors to a staging table, and merged into the target
with one set-based statement run by the database. A replayed batch stages
the same rows and the merge sets the same values, so the sink is idempotent.
Credentials and URLs are arguments; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermline.operators.rolling import usable



def later(new: str, old: str, order: list[str]) -> str:
    """SQL that says whether row ``new`` comes at or after row ``old`` in ``order`` (a row without a place comes first)."""
    condition = "1 = 1"
    for column in reversed(order):
        n, o = new.format(column), old.format(column)
        condition = f"({n} > {o} OR ({n} = {o} AND {condition}))"
    return f"({old.format(order[0])} IS NULL OR {condition})"


def merge_sql(target: str, staging: str, key: str, value: str, order: list[str]) -> str:
    """Standard MERGE of ``staging`` into ``target``; a value that is older than the stored one changes nothing."""
    columns = [value, *order]
    newer = f" AND {later('s.{}', 't.{}', order)}" if order else ""
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED{newer} THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in columns)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join([key, *columns])}) VALUES ({', '.join(f's.{c}' for c in [key, *columns])})"
    )


def mysql_upsert_sql(target: str, staging: str, key: str, value: str, order: list[str]) -> str:
    """The same for MySQL, which has no MERGE."""
    # Assignments take effect one after the other, so the first order column changes last.
    columns = [value, *reversed(order)]
    names = ", ".join([key, *columns])
    change = "{0} = VALUES({0})"
    if order:
        change = f"{{0}} = IF({later('VALUES({})', target + '.{}', order)}, VALUES({{0}}), {target}.{{0}})"
    updates = ", ".join(change.format(c) for c in columns)
    return f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"


class JdbcUpsert:
    """``foreachBatch`` function that upserts each batch's last value per key.

    ``table_order`` names the table's columns for ``order``. With them, a micro-batch that
    comes late does not replace a newer value. Without them, the last micro-batch wins.
    """

    def __init__(
        self,
        url: str,
        target: str,
        properties: dict[str, str],
        key_col: str = "sensor_id",
        value_col: str = "temperature",
        order: tuple[str, ...] = ("seq",),
        table_key: str = "id",
        table_value: str = "temp",
        dialect: str = "merge",
        table_order: tuple[str, ...] = (),
    ):
        self.url = url
        self.target = target
        self.properties = dict(properties)
        self.key_col, self.value_col, self.order = key_col, value_col, list(order)
        self.table_key, self.table_value = table_key, table_value
        if table_order and len(table_order) != len(order):
            raise ValueError("table_order needs a column for each column of order")
        self.table_order = list(table_order)
        self.staging = f"{target}_staging"
        statement = mysql_upsert_sql if dialect == "mysql" else merge_sql
        self.statement = statement(target, self.staging, table_key, table_value, self.table_order)

    def latest(self, batch: DataFrame) -> DataFrame:
        place = [F.col(c).alias(f"_{i}") for i, c in enumerate(self.order)]
        last = F.max_by(F.struct(F.col(self.value_col).alias("value"), *place), F.struct(*self.order)).alias("last")
        found = usable(batch, self.value_col).groupBy(F.col(self.key_col).alias(self.table_key)).agg(last)
        stored = [F.col(f"last._{i}").alias(c) for i, c in enumerate(self.table_order)]
        return found.select(self.table_key, F.col("last.value").alias(self.table_value), *stored)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.latest(batch).write.jdbc(self.url, self.staging, mode="overwrite", properties=self.properties)
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        con = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            con.setAutoCommit(False)
            stmt = con.createStatement()
            stmt.executeUpdate(self.statement)
            con.commit()
            stmt.close()
        except Exception:
            con.rollback()
            raise
        finally:
            con.close()
