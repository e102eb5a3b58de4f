"""Forecasting defaults shared by all jobs."""

# Forecast horizon in days. Also the length of every test set, validation set and fold.
HORIZON = 28

N_FOLDS = 3

# Minimum non-null demand observations per series for every fold to have training data.
MIN_HISTORY = N_FOLDS * HORIZON + 1

# Fill value for the event columns on days without an event.
NO_EVENT = "no_event"

SEED = 17
