"""Tunable constants of the screening rules and outputs.

Every operator takes these as default arguments, so a caller changes a rule
by passing a value, not by editing code.
"""

from __future__ import annotations

# Live verdict: an amount strictly above this is "high".
AMOUNT_THRESHOLD = 5000.0

# Producer rules: look-back windows and the velocity limit.
VELOCITY_WINDOW_MS = 60_000
VELOCITY_MIN_EARLIER = 5
DAY_WINDOW_MS = 86_400_000

# Audit sampling of otherwise clean transactions.
LOCATION_SAMPLE_RATE = 0.05
ANOMALY_SAMPLE_RATE = 0.05
SAMPLING_SEED = 42

# Risk-score bands per reason, in hundredths, bounds included.
RISK_BANDS = {
    "velocity_check_failed": (80, 95),
    "unusual_amount": (85, 99),
    "suspicious_location": (70, 85),
    "anomaly_detected": (65, 80),
    "none": (0, 30),
}

# Card windows: 5-minute windows sliding by 1 minute.
CARD_WINDOW_DURATION = "5 minutes"
CARD_WINDOW_SLIDE = "1 minute"
CARD_WINDOW_MS = 300_000
CARD_WINDOW_AMOUNT_LIMIT = 5000.0
CARD_WINDOW_COUNT_LIMIT = 5

# Streaming: trigger intervals and allowed lateness.
LAKE_TRIGGER = "30 seconds"
ALERT_TRIGGER = "10 seconds"
ALLOWED_LATENESS = "10 minutes"
ALLOWED_LATENESS_MS = 600_000
REPLAY_MEMORY_MS = 48 * 3_600_000

# Fine time bucket that splits a hot key's look-back work across tasks.
LOOKBACK_BUCKET_MS = 1_000
