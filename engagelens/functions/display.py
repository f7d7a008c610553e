"""Display values of the report exports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagelens import config


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quality_tier(q: Column | str) -> Column:
    """'high' from 0.7, 'medium' from 0.55, else 'low'; null counts as 0."""
    v = F.coalesce(_c(q), F.lit(0.0))
    return F.when(v >= 0.7, "high").when(v >= 0.55, "medium").otherwise("low")


def quality_percent(q: Column | str) -> Column:
    """Q as a percentage rounded half up; null counts as 0."""
    return F.round(F.coalesce(_c(q), F.lit(0.0)) * 100).cast("bigint")


def rank_verdict(change: Column | str) -> Column:
    """Underrated above +30, overrated below -30, else stable (null too)."""
    c = _c(change)
    return (F.when(c > 30, config.VERDICT_UNDERRATED)
            .when(c < -30, config.VERDICT_OVERRATED)
            .otherwise(config.VERDICT_STABLE))


def rank_move(change: Column | str) -> Column:
    """'↑ N' for a rise, '↓ N' for a fall, '— 0' for none or unknown."""
    c = _c(change)
    return (F.when(c > 0, F.concat(F.lit("↑ "), c.cast("string")))
            .when(c < 0, F.concat(F.lit("↓ "), (-c).cast("string")))
            .otherwise("— 0"))


def profile_share(s: Column | str) -> Column:
    """Sentiment S in [-1, 1] mapped to [0, 1]; null counts as 0."""
    return (F.coalesce(_c(s), F.lit(0.0)) + 1) / 2


def count_label(n: Column | str) -> Column:
    """'-' for null; 亿 from 1e8 and 万 from 1e4 with one decimal; else 1,234."""
    v = _c(n)

    def scaled(div: int, unit: str) -> Column:
        raised = v.cast("long") + div // 20  # rounds half up to tenths
        tenths = (raised - raised % (div // 10)) / (div // 10)
        return F.concat((tenths / 10).cast("decimal(38,1)").cast("string"), F.lit(unit))

    return (F.when(v.isNull(), "-")
            .when(v >= 100_000_000, scaled(100_000_000, "亿"))
            .when(v >= 10_000, scaled(10_000, "万"))
            .otherwise(F.format_number(v, 0)))


def duration_label(seconds: Column | str) -> Column:
    """'m:ss'; '-' for null or zero."""
    s = _c(seconds)
    return F.when(s.isNull() | (s == 0), "-").otherwise(
        F.format_string("%d:%02d", F.floor(s / 60).cast("bigint"), F.pmod(s, F.lit(60))))


def age_label(as_of: Column, ts: Column | str) -> Column:
    """Relative age of a wall-clock time seen from ``as_of`` (same zone).

    Under a minute '刚刚', then minutes, hours, days and weeks (under 30 days),
    then the date, with the year only when it differs from as_of's year.
    """
    t = _c(ts)
    secs = F.timestamp_diff("SECOND", t.cast("timestamp_ntz"), as_of.cast("timestamp_ntz"))
    minutes = F.floor(secs / 60)
    hours = F.floor(secs / 3600)
    days = F.floor(secs / 86400)
    month_day = F.format_string("%d 月 %d 日", F.month(t), F.dayofmonth(t))
    full = F.format_string("%d 年 %d 月 %d 日", F.year(t), F.month(t), F.dayofmonth(t))
    return (F.when(t.isNull(), "-")
            .when(minutes < 1, "刚刚")
            .when(minutes < 60, F.format_string("%d 分钟前", minutes))
            .when(hours < 24, F.format_string("%d 小时前", hours))
            .when(days < 7, F.format_string("%d 天前", days))
            .when(days < 30, F.format_string("%d 周前", F.floor(days / 7)))
            .when(F.year(t) == F.year(as_of), month_day)
            .otherwise(full))


def shorten(text: Column | str, n: int = 30) -> Column:
    """The first n code points, with '...' appended when the text was longer."""
    t = _c(text)
    return F.when(F.char_length(t) > n, F.concat(F.substring(t, 1, n), F.lit("..."))).otherwise(t)


def sentiment_label_display(label: Column | str) -> Column:
    """Display names of the three labels; other values pass through."""
    names = F.create_map(F.lit("positive"), F.lit("正向"), F.lit("negative"), F.lit("负向"),
                         F.lit("neutral"), F.lit("中性"))
    lab = _c(label)
    return F.coalesce(F.try_element_at(names, lab), lab)
