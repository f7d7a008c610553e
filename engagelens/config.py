"""Constants and tunable choices of the ranking model.

Everything that changes a result lives here as a frozen dataclass, so a job
states its variant explicitly (for example the on-demand quality preset) and
tests can construct alternatives without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Engagement metrics in the order they appear in every table and formula.
METRICS = ("view", "like", "coin", "favorite", "share")

# Base weight b and quality sensitivity k of each metric (view, like, coin,
# favorite, share).  Static score = sum(b * n); the dynamic score shifts each
# weight by (1 + k * Q) and adds a quality term.
BASE_WEIGHTS = {"view": 0.30, "like": 0.25, "coin": 0.20, "favorite": 0.15, "share": 0.10}
QUALITY_SENSITIVITY = {"view": -0.30, "like": 0.10, "coin": 0.20, "favorite": 0.15, "share": 0.15}

# Text the taxonomy resolver writes for ids it only knows by range, and for
# videos with no usable category at all.
UNKNOWN_SUBCATEGORY_FORMAT = "未知子分区(tid={tid})"
UNCATEGORISED = "未分类"

# Display strings of the report exports: rank verdicts, quality tiers.
VERDICT_UNDERRATED = "反流量党 · 被低估的优质内容"
VERDICT_OVERRATED = "流量党 · 评分被高估"
VERDICT_STABLE = "评分相对稳定"

# Serving-table column widths (code points) used when publishing.
VIDEO_TITLE_WIDTH = 250
VIDEO_DESCRIPTION_WIDTH = 5000
OWNER_NAME_WIDTH = 100
COMMENT_MESSAGE_WIDTH = 1000


@dataclass(frozen=True)
class SentimentConfig:
    """How class probabilities become score, confidence and a label."""

    # Confidence below the threshold is labelled neutral.  The two shipped
    # models were calibrated with different thresholds.
    neutral_thresholds: tuple[tuple[str, float], ...] = (("v1", 0.6), ("v2", 0.65))
    default_threshold: float = 0.65
    # Comments whose confidence is strictly above this count as decisive (D).
    decisive_confidence: float = 0.7

    def threshold(self, model_id: str) -> float:
        return dict(self.neutral_thresholds).get(model_id, self.default_threshold)


@dataclass(frozen=True)
class QualityConfig:
    """Weights of the quality coefficient Q = a*sigmoid(2S) + b*C + c*D."""

    sentiment_weight: float = 0.50
    consistency_weight: float = 0.25
    depth_weight: float = 0.25
    decisive_confidence: float = 0.7
    # 'sample' for the batch job, 'population' for on-demand analysis.
    deviation: str = "sample"
    # When True a video without comments gets neutral fixed values
    # (S 0, C 1, D 0, Q 0.5, count 0) instead of being absent.
    fill_missing: bool = False
    min_weight_total: float = 1e-9


BATCH_QUALITY = QualityConfig()
ON_DEMAND_QUALITY = QualityConfig(deviation="population", fill_missing=True)


@dataclass(frozen=True)
class ScoringConfig:
    """Engagement weights and the quality term of the dynamic score."""

    base_weights: dict = field(default_factory=lambda: dict(BASE_WEIGHTS))
    sensitivity: dict = field(default_factory=lambda: dict(QUALITY_SENSITIVITY))
    quality_weight: float = 0.20
    neutral_quality: float = 0.5
    flat_range: float = 1e-9
    # Scores are ranked after rounding to this many decimals so that the
    # order does not depend on floating-point summation order.
    rank_decimals: int = 9


DEFAULT_SCORING = ScoringConfig()
