"""Key columns that identify assets, days and pulls throughout the library."""

SITE_KEY = ("site_id",)
RACK_KEY = (*SITE_KEY, "rack_id")
MODULE_KEY = (*RACK_KEY, "battery_module_id")

SITE_DAY_KEY = (*SITE_KEY, "op_date")
RACK_DAY_KEY = (*RACK_KEY, "op_date")
MODULE_DAY_KEY = (*MODULE_KEY, "op_date")

SITE_TS_KEY = (*SITE_KEY, "ts")
# The timestamp key plus the minute of the day, which enables file skipping.
STORED_TS_KEY = (*SITE_TS_KEY, "op_minute")
RACK_TICK_KEY = (*RACK_KEY, "tick")
MODULE_TICK_KEY = (*MODULE_KEY, "tick")

# A pull is one response from a price or forecast service; a run is the minute under which it is archived.
PULL_KEY = (*SITE_KEY, "pulled_at")
RUN_KEY = (*SITE_KEY, "run_id")
