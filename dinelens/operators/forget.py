"""Diners without recent activity, and tables without their personal data.

All spellings of an id (letter case, outer white space) are one diner.  What the diner spent and
rated stays in the tables without a name, so sales and rating reports keep their figures.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.parsing import strip_white
from dinelens.functions.times import as_date, epoch_of_date, epoch_seconds
from dinelens.operators.ingest import epoch_sql

#: The tables that name diners, and the column that does.
ID_COLUMNS = {
    "diner_documents": "userID", "visit_feed": "userID", "saved_recommendations": "userId", "report_requests": "user_id",
}
COUNTS = ("documents", "visits", "messages", "saved", "requests")
#: Copies of the list of forgotten diners, over which the rows of one busy diner are spread.
COPIES = 32


def plain_id(name: str) -> Column:
    """The id in lower case without outer white space."""
    return F.lower(strip_white(name))


def inactive_diners(tables: dict[str, DataFrame], day: _dt.date | str) -> DataFrame:
    """Diners of whom nothing landed, arrived or took place from `day` (00:00 UTC) on, with their entries per table.

    One aggregate over all four tables: each task first adds up the entries of its own diners.
    Stored recommendations and report requests are no activity.
    """
    start = epoch_of_date(as_date(day))

    def recent(stamp: str) -> Column:
        return F.unix_micros(stamp) >= F.lit(start * 1_000_000)

    def visited(text: Column | str) -> Column:
        return F.coalesce(epoch_seconds(text) >= F.lit(start), F.lit(False))

    nested = "placeInteractionDetails"
    active = {
        "diner_documents": recent("landed_at") | F.coalesce(F.exists(nested, lambda v: visited(v["visitDate"])), F.lit(False)),
        "visit_feed": recent("received_at") | visited("visitDate"),
    }
    counted = {
        "diner_documents": {"documents": F.lit(1), "visits": F.coalesce(F.array_size(nested), F.lit(0))},
        "visit_feed": {"messages": F.lit(1)}, "saved_recommendations": {"saved": F.lit(1)},
        "report_requests": {"requests": F.lit(1)},
    }
    entries = None
    for name, column in ID_COLUMNS.items():
        part = tables[name].where(F.col(column).isNotNull()).select(
            plain_id(column).alias("diner"), active.get(name, F.lit(False)).alias("_active"),
            *(counted[name].get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS))
        entries = part if entries is None else entries.unionByName(part)
    per_diner = entries.groupBy("diner").agg(F.max("_active").alias("_active"), *(F.sum(c).alias(c) for c in COUNTS))
    return per_diner.where(~F.col("_active")).drop("_active")


def without_diners(rows: DataFrame, table: str, forgotten: DataFrame) -> DataFrame:
    """The `table` rows without the personal data of the `forgotten` (column diner).

    Stored recommendations are left out, messages and requests lose their id, and documents
    keep only their visits and landing time.  All other rows stay as they are.
    """
    column = ID_COLUMNS[table]
    spread = F.xxhash64(*rows.columns)
    # No id starts with white space once it is plain, so rows without an id match nobody and lie anywhere.
    keyed = rows.withColumn("_diner", F.coalesce(plain_id(column), F.concat(F.lit(" "), spread.cast("string")))).withColumn(
        "_copy", F.pmod(spread, F.lit(COPIES)).cast("int"))
    listed = forgotten.select(F.col("diner").alias("_diner"), F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("_copy"))
    if table == "saved_recommendations":
        return keyed.join(listed, ["_diner", "_copy"], "left_anti").select(*rows.columns)
    marked = keyed.join(listed.withColumn("_gone", F.lit(True)), ["_diner", "_copy"], "left")
    cleared = [c for c in rows.columns if c not in ("placeInteractionDetails", "landed_at")] if table == "diner_documents" else [column]
    return marked.select(*(F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in cleared else F.col(c) for c in rows.columns))


# Reference SQL (DuckDB).
def inactive_diners_sql(day: str) -> str:
    """Reference SQL of the inactive diners and their entries."""
    start = epoch_of_date(day)

    def plain(column: str) -> str:
        return f"lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) AS diner"

    return (
        f"WITH e AS (SELECT {plain('userID')}, epoch_us(landed_at) >= {start * 1_000_000} AS active, 1 AS d, "
        "coalesce(len(placeInteractionDetails), 0) AS v, 0 AS m, 0 AS s, 0 AS r FROM diner_documents UNION ALL "
        f"SELECT {plain('userID')}, coalesce(({epoch_sql('t')}) >= {start}, false), 0, 0, 0, 0, 0 FROM (SELECT userID, x.visitDate AS t "
        "FROM (SELECT userID, unnest(placeInteractionDetails) AS x FROM diner_documents)) UNION ALL "
        f"SELECT {plain('userID')}, epoch_us(received_at) >= {start * 1_000_000} OR coalesce(({epoch_sql('visitDate')}) >= {start}, "
        "false), 0, 0, 1, 0, 0 FROM visit_feed UNION ALL "
        f"SELECT {plain('userId')}, false, 0, 0, 0, 1, 0 FROM saved_recommendations UNION ALL "
        f"SELECT {plain('user_id')}, false, 0, 0, 0, 0, 1 FROM report_requests) "
        "SELECT diner, sum(d)::BIGINT AS documents, sum(v)::BIGINT AS visits, sum(m)::BIGINT AS messages, "
        "sum(s)::BIGINT AS saved, sum(r)::BIGINT AS requests FROM e WHERE diner IS NOT NULL GROUP BY diner HAVING NOT bool_or(active)"
    )
