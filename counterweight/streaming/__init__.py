"""Structured Streaming jobs that keep training data and its metrics up to date.

Results must not depend on arrival order, so these jobs set no watermark, which would drop rows
based on when they arrive. Lateness is determined from each row's own two timestamps instead.
"""

from counterweight.streaming.balance import (
    CampaignBalance,
    SlidingImbalance,
    stream_class_balance,
    stream_sliding_imbalance,
)
from counterweight.streaming.exports import (
    ArrivalOversampling,
    ExportIngestion,
    stream_oversample_new_rows,
    stream_prepare_csv,
)
from counterweight.streaming.neighbors import LiveNeighbors, stream_minority_knn
from counterweight.streaming.outcomes import OutcomeConfusion, stream_outcome_confusion
from counterweight.streaming.top_up import RunningTopUp, stream_running_top_up
from counterweight.streaming.weekly import WeeklyOversampling, stream_weekly_oversample

__all__ = [
    "ArrivalOversampling",
    "CampaignBalance",
    "ExportIngestion",
    "LiveNeighbors",
    "OutcomeConfusion",
    "RunningTopUp",
    "SlidingImbalance",
    "WeeklyOversampling",
    "stream_class_balance",
    "stream_minority_knn",
    "stream_outcome_confusion",
    "stream_oversample_new_rows",
    "stream_prepare_csv",
    "stream_running_top_up",
    "stream_sliding_imbalance",
    "stream_weekly_oversample",
]
