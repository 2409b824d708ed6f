"""SQL expressions for binary classification metrics."""

from tillwatch.functions.numeric import ratio_or_zero

# Confusion matrix counts, aggregated over rows that have both a label and a prediction.
CONFUSION_COUNTS = {
    "tn": "count_if(is_anomaly = 0 AND predicted_anomaly = 0)",
    "fp": "count_if(is_anomaly = 0 AND predicted_anomaly = 1)",
    "fn": "count_if(is_anomaly = 1 AND predicted_anomaly = 0)",
    "tp": "count_if(is_anomaly = 1 AND predicted_anomaly = 1)",
}

# Metrics derived from the confusion matrix counts. Each is 0 when undefined.
CLASSIFICATION_METRICS = {
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
