"""Schema constants shared by all jobs: key columns, metrics and profiler header mappings.

A *query* is a benchmark query such as ``q2`` and a *test* is a numbered experiment. A *series* is
one query in one test. It is repeated N times; each *iteration* (a *frame* in the profiler) yields
one *report* with the CPU time of every function.
"""

FUNCTION_COLUMN = "function_full"
SERIES_KEYS = ("query_name", "test_id")
SERIES_FUNCTION_KEYS = (*SERIES_KEYS, FUNCTION_COLUMN)
REPORT_KEYS = (*SERIES_KEYS, "iteration")
FRAME_KEYS = ("run_name", "frame_domain", "frame")

NAME_COLUMNS = (FUNCTION_COLUMN, "function_short", "module_name")
TIERS = ("t_idle", "t_poor", "t_ok", "t_ideal", "t_over")
METRICS = ("cpu_time", *TIERS)
LINE_COLUMNS = (*NAME_COLUMNS, *METRICS)

# The profiler's header name for each column, in report column order.
REPORT_HEADERS = {
    "function_short": "Function",
    "cpu_time": "CPU Time",
    "t_idle": "CPU Time:Effective Time:Idle",
    "t_poor": "CPU Time:Effective Time:Poor",
    "t_ok": "CPU Time:Effective Time:Ok",
    "t_ideal": "CPU Time:Effective Time:Ideal",
    "t_over": "CPU Time:Effective Time:Over",
    "module_name": "Module",
    "function_full": "Function (Full)",
}

# Result file headers: the report headers with underscores for spaces, plus the wall time estimate.
RESULT_HEADERS = {
    **{column: header.replace(" ", "_") for column, header in REPORT_HEADERS.items()},
    "wall_time": "Wall_Time_Approx",
}

# The number of cores assumed busy in each utilisation tier. Idle time is excluded from wall time.
TIER_DIVISORS = {"t_poor": 2.0, "t_ok": 6.0, "t_ideal": 10.0, "t_over": 20.0}

# The module names that the profiler assigns to code compiled or generated by the JVM.
JVM_MODULES = ("[Compiled Java code]", "[Dynamic code]")

# Report lines with CPU time at or below this threshold, in seconds, are treated as noise.
MIN_CPU_TIME = 0.05

# Differences below this are floating-point noise rather than measurements.
TOLERANCE = 1e-9
