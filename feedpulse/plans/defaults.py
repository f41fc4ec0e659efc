"""Default parameters of the queries: the report date, the monitor's clock and
the experiments analysed when none is given."""

import datetime as dt

AS_OF = dt.date(2024, 5, 6)           # report run date; "yesterday" is the day before
DAY = dt.date(2024, 5, 5)             # data day of single-day queries
NOW = dt.datetime(2024, 4, 25, 14, 50)  # monitor clock
REPORT_DAYS = 14                      # trailing window of the daily reports
RUN_TIME = dt.time(23)                # when the daily run for the day before starts
SHOWN_DAYS = 7                        # days shown in the weekly report
TOP_FILE_K = 20                       # posts in the daily top-posts file
TOP_TEXT_K = 3                        # posts named in the report message
MONITOR_DAYS = 20                     # dates scanned by the slot monitor
LOOKBACK_DAYS = 19                    # earlier days in a slot's baseline
MINOR, MAJOR = 0.2, 1.0               # alert thresholds, in standard deviations
AA_PERIOD = (dt.date(2024, 4, 15), dt.date(2024, 4, 21))
AB_PERIOD = (dt.date(2024, 4, 22), dt.date(2024, 4, 28))
AA_EXPERIMENT = 5101
AB_EXPERIMENT = 5102
LINEARIZATION_EXPERIMENTS = (5102, 5103)
SEGMENT_ARM = 2
SEGMENT_THRESHOLD = 0.2
SMOOTHING_ALPHA = 5.0
SALT, N_BUCKETS = "exp_mess_1", 100
BOOTSTRAP_REPLICATES = 5000
AA_ITERATIONS, AA_SAMPLE_SIZE = 100_000, 500
SEED = 42
BACKFILL = (dt.date(2024, 4, 1), dt.date(2024, 5, 5))
STREAM_DELAY_MINUTES = 10
