"""Loyalty scoring: score bands, follow-up routing, NPS and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROMOTER, PASSIVE, DETRACTOR = "promoter", "passive", "detractor"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(score) -> Column:
    """promoter for 9-10, passive for 7-8, detractor for 0-6, null otherwise."""
    s = _col(score)
    return (F.when(s.between(9, 10), F.lit(PROMOTER))
            .when(s.between(7, 8), F.lit(PASSIVE))
            .when(s.between(0, 6), F.lit(DETRACTOR)))


def followup_question(score) -> Column:
    """The follow-up question a score leads to: 2 for promoters, 3 for passives, 4 for detractors."""
    s = _col(score)
    return (F.when(s.between(9, 10), F.lit(2))
            .when(s.between(7, 8), F.lit(3))
            .when(s.between(0, 6), F.lit(4))).cast("int")


def report_priority(score) -> Column:
    """Report priority of a band: promoters 3, passives 2, detractors 1."""
    s = _col(score)
    return (F.when(s.between(9, 10), F.lit(3))
            .when(s.between(7, 8), F.lit(2))
            .when(s.between(0, 6), F.lit(1))).cast("int")


def band_count_aggs(score="score") -> list[Column]:
    """promoters, passives, detractors and responses of a group of clean scores."""
    s = _col(score)
    return [
        F.count_if(s >= 9).alias("promoters"),
        F.count_if(s.between(7, 8)).alias("passives"),
        F.count_if(s <= 6).alias("detractors"),
        F.count(s).alias("responses"),
    ]


def nps(promoters="promoters", detractors="detractors", responses="responses") -> Column:
    """100 * (promoters - detractors) / responses; null when there are no responses."""
    return F.try_divide((_col(promoters) - _col(detractors)) * F.lit(100.0), _col(responses).cast("double"))


def response_rate(responses="responses", recipients="recipients") -> Column:
    """100 * responses / recipients; null when there are no recipients. May pass 100."""
    return F.try_divide(_col(responses) * F.lit(100.0), _col(recipients).cast("double"))
