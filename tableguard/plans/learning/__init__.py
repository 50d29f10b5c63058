"""Jobs that train on historical records to predict unknown or missing values.

Prediction jobs train only on records dated before a cutoff. Later records form the holdout set, and
the model's holdout metrics are written alongside its predictions as ``<result>_quality``.
"""

from tableguard.plans.learning.duration import predict_operation_duration
from tableguard.plans.learning.recommendations import recommend_equipment
from tableguard.plans.learning.report_types import classify_report_type
from tableguard.plans.learning.success import predict_operation_success

__all__ = [
    "classify_report_type",
    "predict_operation_duration",
    "predict_operation_success",
    "recommend_equipment",
]
