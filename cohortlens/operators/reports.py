"""Dashboard data sets: segment bars and labels, KPI row, champions action list, data bars.

Segment-level tables have one row per segment label (a handful), so ordering them with a
window is free. The champions list grows with the customer base: its positions come from
a distributed global row number, its tier edges from the two-pass exact quantile, and
its bar bins from one min/max aggregate broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.numbers import (
    grouped_int_text, money_short, money_sum, round_half_even, shortest_text,
)
from cohortlens.functions.segments import CHAMPIONS, segment_color, tier_from_edges
from cohortlens.functions.text import strip_whitespace
from cohortlens.operators.ordering import global_row_number
from cohortlens.operators.quantiles import exact_quantiles, with_scalar_row
from cohortlens.operators.segments import SEGMENTS_CTE_SQL
from cohortlens.operators.cohort import COHORT_CTES_SQL

PAGE_SIZE = 15
BINS = 50


def segment_revenue(segmented: DataFrame) -> DataFrame:
    """Revenue, customers, share, average and bar order per segment, with totals on each row."""
    per = segmented.groupBy("segment").agg(
        money_sum(F.col("monetary")).alias("revenue"), F.count(F.lit(1)).alias("customer_count")
    )
    total = segmented.agg(money_sum(F.col("monetary")).alias("total_net_revenue"))
    with_total = with_scalar_row(per, total).withColumn(
        "revenue_share", round_half_even(F.col("revenue") / F.col("total_net_revenue") * 100, 1)
    )
    # One row per segment label: a window over this tiny frame costs nothing.
    everything = Window.partitionBy()
    return with_total.select(
        "segment", "revenue", "customer_count", "revenue_share",
        (F.col("revenue") / F.col("customer_count")).alias("avg_per_customer"),
        F.row_number().over(Window.orderBy("revenue", "segment")).cast("int").alias("bar_order"),
        "total_net_revenue",
        F.max("revenue_share").over(everything).alias("max_share"),
    )


def revenue_share(segmented: DataFrame) -> DataFrame:
    """Rounded revenue share per segment, as a number and as text, largest first."""
    per = segmented.groupBy("segment").agg(money_sum(F.col("monetary")).alias("_rev"))
    total = segmented.agg(money_sum(F.col("monetary")).alias("_total"))
    shares = with_scalar_row(per, total).select(
        "segment", round_half_even(F.col("_rev") / F.col("_total") * 100, 1).alias("revenue_share_pct")
    )
    return shares.select(
        "segment", "revenue_share_pct",
        F.concat(shortest_text(F.col("revenue_share_pct")), F.lit("%")).alias("share_text"),
        F.row_number().over(Window.orderBy(F.desc("revenue_share_pct"), "segment"))
        .cast("int").alias("share_rank"),
    ).orderBy("share_rank")


def segment_labels(seg_revenue: DataFrame) -> DataFrame:
    """Short money text, bar captions, two-line tick labels and colours per segment."""
    return seg_revenue.select(
        "segment",
        money_short(F.col("revenue")).alias("money_label"),
        F.concat(
            shortest_text(F.col("revenue_share")), F.lit("%   ·   "),
            money_short(F.col("revenue")), F.lit("   ·   "),
            grouped_int_text(F.col("customer_count")), F.lit(" klien"),
        ).alias("bar_label"),
        F.concat(
            F.lit("<b>"), F.col("segment"), F.lit("</b><br>avg "),
            money_short(F.col("avg_per_customer")), F.lit("/klien"),
        ).alias("tick_label"),
        segment_color(F.col("segment")).alias("bar_color"),
    )


def kpi_summary(segmented: DataFrame, retention: DataFrame) -> DataFrame:
    """Headline numbers: customers, net revenue, champions count and share, month-1 retention."""
    champ = F.col("segment") == CHAMPIONS
    seg = segmented.agg(
        F.count(F.lit(1)).alias("total_customers"),
        money_sum(F.col("monetary")).alias("net_revenue"),
        F.count_if(champ).alias("champions_count"),
        money_sum(F.when(champ, round_half_even(F.col("monetary"), 2)).otherwise(F.lit(0.0)))
        .alias("_champ_rev"),
    )
    m1 = retention.where(F.col("cohort_index") == 1).agg(
        (F.sum("retention_rate_pct").cast("double") / F.count(F.lit(1))).alias("_m1")
    )
    return with_scalar_row(seg, m1).select(
        "total_customers", "net_revenue", "champions_count",
        F.when(F.col("net_revenue") == 0, F.lit(None).cast("double"))
        .otherwise(round_half_even(F.col("_champ_rev") / F.col("net_revenue") * 100, 1))
        .alias("champions_share_pct"),
        round_half_even(F.col("_m1"), 1).alias("avg_retention_m1"),
    )


def champions_list(segmented: DataFrame, workdir: str) -> DataFrame:
    """Champion customers by rounded value, with tertile tiers over the whole list."""
    champs = segmented.where(F.col("segment") == CHAMPIONS).withColumn(
        "monetary", round_half_even(F.col("monetary"), 2)
    )
    edges = exact_quantiles(champs, "monetary", [Fraction(1, 3), Fraction(2, 3)]).drop("n")
    tiered = with_scalar_row(champs, edges).withColumn(
        "priority_tier", tier_from_edges(F.col("monetary"), F.col("q0"), F.col("q1"))
    )
    numbered = global_row_number(
        tiered.select("customer_id", "priority_tier", "recency", "frequency", "monetary", "return_rate"),
        [F.desc("monetary"), F.asc("customer_id")],
        f"{workdir}/champions_sorted",
    )
    return numbered.select(
        "position", "customer_id", "priority_tier", "recency", "frequency", "monetary", "return_rate"
    )


def champions_page(champions: DataFrame, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows of page ``page`` (0-based) of the action list, in list order."""
    first = page * page_size + 1
    return champions.where(
        (F.col("position") >= first) & (F.col("position") < first + page_size)
    ).orderBy("position")


def champions_search(champions: DataFrame, conditions: Sequence[str], order: Sequence[tuple[str, bool]],
                     path: str) -> DataFrame:
    """The rows of the action list that meet all conditions, with their place in the chosen order.

    Conditions are SQL expressions over the list's columns; ``order`` names columns and
    whether each ascends. Equal rows follow the customer number.
    """
    found = champions.where(" AND ".join(f"({x})" for x in conditions) or "true")
    by = [F.asc(c) if ascending else F.desc(c) for c, ascending in order]
    return global_row_number(found, [*by, F.asc("customer_id")], path, "place").select("place", *champions.columns)


def champions_contacts(champions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Action list with contact details of each champion's account (left join by customer)."""
    contacts = accounts.select(
        "customer_id", "company_name", "contact_name",
        F.lower(strip_whitespace(F.col("email"))).alias("email"),
        "phone", "account_manager",
    )
    return champions.select("position", "customer_id", "priority_tier", "monetary").join(
        contacts, on="customer_id", how="left"
    ).select(
        "position", "customer_id", "priority_tier", "monetary", "company_name", "contact_name",
        "email", "phone", "account_manager",
    )


def monetary_bins(champions: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width bins of the list's rounded monetary for in-cell bars (max lands in the last)."""
    rng = champions.agg(F.min("monetary").alias("_lo"), F.max("monetary").alias("_hi"))
    m, lo = F.col("monetary"), F.col("_lo")
    w = F.col("_hi") - lo

    def edge(i):
        return lo + w * (i.cast("double") / F.lit(float(bins)))

    guess = F.least(F.greatest(F.floor((m - lo) / w * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Correct the float guess by one step against the exact edge definition.
    down = F.when((guess > 0) & (m < edge(guess)), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (m >= edge(down + 1)), down + 1).otherwise(down)
    b = F.when(w == 0, F.lit(bins - 1)).otherwise(up).cast("int")
    return with_scalar_row(champions.select("customer_id", "monetary"), rng).select(
        "customer_id", "monetary", b.alias("bin"), ((b + 1) * 2).cast("int").alias("bar_pct")
    )


# ---- DuckDB statements ----

SEGMENT_REVENUE_SQL = f"""WITH {SEGMENTS_CTE_SQL},
per AS (SELECT segment, sum(monetary) AS revenue, count(*) AS customer_count FROM seg GROUP BY 1),
t AS (SELECT sum(monetary) AS total_net_revenue FROM seg),
sh AS (SELECT per.*, round_even(revenue / total_net_revenue * 100 * 10, 0) / 10 AS revenue_share,
              total_net_revenue FROM per, t)
SELECT segment, revenue, customer_count, revenue_share, revenue / customer_count AS avg_per_customer,
       CAST(row_number() OVER (ORDER BY revenue, segment) AS INTEGER) AS bar_order,
       total_net_revenue, max(revenue_share) OVER () AS max_share
FROM sh"""

REVENUE_SHARE_SQL = f"""WITH {SEGMENTS_CTE_SQL},
per AS (SELECT segment, sum(monetary) AS rev FROM seg GROUP BY 1),
t AS (SELECT sum(monetary) AS total FROM seg),
sh AS (SELECT segment, round_even(rev / total * 100 * 10, 0) / 10 AS revenue_share_pct FROM per, t)
SELECT segment, revenue_share_pct,
       CASE WHEN revenue_share_pct = trunc(revenue_share_pct)
            THEN CAST(CAST(revenue_share_pct AS BIGINT) AS VARCHAR) || '.0'
            ELSE CAST(revenue_share_pct AS VARCHAR) END || '%' AS share_text,
       CAST(row_number() OVER (ORDER BY revenue_share_pct DESC, segment) AS INTEGER) AS share_rank
FROM sh"""

KPI_SUMMARY_SQL = f"""WITH {SEGMENTS_CTE_SQL},{COHORT_CTES_SQL},
k AS (
  SELECT count(*) AS total_customers, sum(monetary) AS net_revenue,
         count(*) FILTER (WHERE segment = 'Loyal/Champions') AS champions_count,
         coalesce(sum(round_even(monetary * 100, 0) / 100) FILTER (WHERE segment = 'Loyal/Champions'), 0)
           AS champ_rev
  FROM seg
),
m1 AS (SELECT CAST(sum(retention_rate_pct) AS DOUBLE) / count(*) AS m FROM retention WHERE cohort_index = 1)
SELECT total_customers, net_revenue, champions_count,
       CASE WHEN net_revenue = 0 THEN NULL
            ELSE round_even(champ_rev / net_revenue * 100 * 10, 0) / 10 END AS champions_share_pct,
       round_even(m * 10, 0) / 10 AS avg_retention_m1
FROM k, m1"""

CHAMPIONS_CTE_SQL = f"""{SEGMENTS_CTE_SQL},
ch AS (
  SELECT customer_id, recency, frequency, round_even(monetary * 100, 0) / 100 AS monetary, return_rate
  FROM seg WHERE segment = 'Loyal/Champions'
),
ce AS (SELECT quantile_cont(monetary, 1/3) AS q1, quantile_cont(monetary, 2/3) AS q2 FROM ch),
champions AS (
  SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS position,
         customer_id,
         CASE WHEN monetary <= q1 THEN 'Tier 3' WHEN monetary <= q2 THEN 'Tier 2'
              ELSE 'Tier 1 (Prioritas Utama)' END AS priority_tier,
         recency, frequency, monetary, return_rate
  FROM ch, ce
)"""

CHAMPIONS_LIST_SQL = f"WITH {CHAMPIONS_CTE_SQL}\nSELECT * FROM champions"
CHAMPIONS_PAGE_SQL = f"""WITH {CHAMPIONS_CTE_SQL}
SELECT * FROM champions WHERE position BETWEEN 16 AND 30 ORDER BY position"""
CHAMPIONS_SEARCH_SQL = f"""WITH {CHAMPIONS_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY recency DESC, monetary DESC, customer_id) AS INTEGER) AS place, *
FROM champions WHERE frequency >= 5 AND recency > 30"""
CHAMPIONS_CONTACTS_SQL = rf"""WITH {CHAMPIONS_CTE_SQL}
SELECT c.position, c.customer_id, c.priority_tier, c.monetary, a.company_name, a.contact_name,
       lower(regexp_replace(a.email, '^[ \t\n\r\f\p{{Z}}]+|[ \t\n\r\f\p{{Z}}]+$', '', 'g')) AS email,
       a.phone, a.account_manager
FROM champions c LEFT JOIN customer_accounts a USING (customer_id)"""
MONETARY_BINS_SQL = f"""WITH {CHAMPIONS_CTE_SQL},
r AS (SELECT min(monetary) AS lo, max(monetary) AS hi FROM champions),
e AS (SELECT i, lo + (hi - lo) * (i / 50.0) AS edge FROM r, range(0, 50) t(i))
SELECT c.customer_id, c.monetary, CAST(max(e.i) AS INTEGER) AS bin,
       CAST(2 * (max(e.i) + 1) AS INTEGER) AS bar_pct
FROM champions c JOIN e ON c.monetary >= e.edge GROUP BY 1, 2"""
