"""Business-segment rule, risk flag and priority-tier labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names shown to the sales team.
CHAMPIONS = "Loyal/Champions"
AT_RISK = "At Risk"
NEW_POTENTIAL = "New Potential"
SLEEPING_DOGS = "Sleeping Dogs"

# Bar colours of the segment chart; any other segment uses the grey of Sleeping Dogs.
SEGMENT_COLORS = {
    CHAMPIONS: "#D9A23B",
    NEW_POTENTIAL: "#2F6F63",
    AT_RISK: "#3D4A73",
    SLEEPING_DOGS: "#A9AFC0",
}
DEFAULT_COLOR = "#A9AFC0"

# Return rate at or above which a customer or cluster is labelled a sleeping dog.
HIGH_RETURN_RATE = 0.20
# Return rate above which a customer is flagged high-risk (strictly greater).
RISK_RETURN_RATE = 0.15
RISK_HIGH = "Risiko Tinggi"
RISK_NORMAL = "Normal"

# Priority tiers from the lowest to the highest tertile of monetary value.
TIER_3 = "Tier 3"
TIER_2 = "Tier 2"
TIER_1 = "Tier 1 (Prioritas Utama)"


def segment_rule(recency: Column, frequency: Column, monetary: Column, return_rate: Column,
                 median_recency: Column, median_frequency: Column, median_monetary: Column) -> Column:
    """First matching rule gives the segment; ties with a median count as high / recent.

    A null recency makes both recency tests false (SQL three-valued logic does that).
    """
    high_m = monetary >= median_monetary
    high_f = frequency >= median_frequency
    recent = recency <= median_recency
    return (
        F.when(return_rate >= F.lit(HIGH_RETURN_RATE), F.lit(SLEEPING_DOGS))
        .when(high_m & high_f & recent, F.lit(CHAMPIONS))
        .when(high_m & (recency > median_recency), F.lit(AT_RISK))
        .when((monetary < median_monetary) & (frequency < median_frequency) & recent, F.lit(NEW_POTENTIAL))
        .otherwise(F.lit(SLEEPING_DOGS))
    )


def risk_highlight(return_rate: Column) -> Column:
    return F.when(return_rate > F.lit(RISK_RETURN_RATE), F.lit(RISK_HIGH)).otherwise(F.lit(RISK_NORMAL))


def tier_from_edges(value: Column, q1: Column, q2: Column) -> Column:
    """'Tier 3' up to q1, 'Tier 2' up to q2, else tier 1; a value on an edge takes the lower tier."""
    return (
        F.when(value <= q1, F.lit(TIER_3))
        .when(value <= q2, F.lit(TIER_2))
        .otherwise(F.lit(TIER_1))
    )


def segment_color(segment: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in SEGMENT_COLORS.items() for x in kv])
    return F.coalesce(mapping[segment], F.lit(DEFAULT_COLOR))
