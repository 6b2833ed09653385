"""Default parameters shared by the jobs."""

import datetime

# Run date used for ``recency_now`` unless the caller gives another one.  Pinning it keeps
# results reproducible; the valuation itself is anchored on the data, not the clock.
AS_OF = datetime.date(2023, 3, 25)

# Yearly discount rate of the CLV formula.
DISCOUNT = 0.1

# Days in the CLV horizon: value decays linearly to zero one year after the last purchase.
HORIZON_DAYS = 365

# Model id of the shipped eleven-segment rule model.
PRESET_MODEL_ID = "preset_2011"
