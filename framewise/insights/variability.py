"""Per-function CPU time variability across iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    instr,
    length,
    lit,
    posexplode_outer,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from framewise.functions.metrics import round_for_ranking, top_by_score, snap_to_zero
from framewise.functions.vectors import (
    array_skewness,
    array_value_range,
    array_std,
    deviations,
    dot,
    one_to,
    sorted_quantile,
)
from framewise.operators.iterations import cpu_vectors
from framewise.operators.relational import (
    null_safe_join,
    top_k_per_group,
    with_computed_columns,
)
from framewise.schema import (
    FUNCTION_COLUMN,
    MIN_CPU_TIME,
    SERIES_KEYS,
    SERIES_FUNCTION_KEYS,
    TOLERANCE,
)
from framewise.sources.scratch import stage


def most_skewed_functions(samples: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most right-skewed functions per query, with their peak iterations.

    Only functions whose average CPU time is above the noise floor are considered.
    """
    skew = round_for_ranking("skew")
    average = round_for_ranking("average")
    candidates = cpu_vectors(samples, min_iterations=3).filter(average > MIN_CPU_TIME)
    peak_iteration = array_position("cpu_times", array_max("cpu_times")).cast("int")
    skewed = with_computed_columns(candidates, skew=array_skewness("cpu_times")).filter(
        skew > 0
    )
    order_by = [skew.desc(), average.desc(), "test_id", FUNCTION_COLUMN]
    top_functions = top_k_per_group(skewed, ["query_name"], order_by, k, "skew_rank")
    return top_functions.withColumn("peak_iteration", peak_iteration).select(
        "query_name",
        "skew_rank",
        "test_id",
        FUNCTION_COLUMN,
        "average",
        "skew",
        "peak_iteration",
    )


def function_spread(samples: DataFrame) -> DataFrame:
    """Compute each function's range, quartiles and standard deviation across iterations."""
    quantiles = {"min_cpu": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_cpu": 1.0}
    vectors = with_computed_columns(
        cpu_vectors(samples),
        ascending=sort_array("cpu_times"),
        std=array_std("cpu_times"),
    )
    return vectors.select(
        *SERIES_FUNCTION_KEYS,
        *(
            sorted_quantile(col("ascending"), p).alias(name)
            for name, p in quantiles.items()
        ),
        snap_to_zero(col("std")).alias("std_cpu"),
    )


def _iteration_totals(vectors: DataFrame) -> DataFrame:
    """Sum each series' vectors element-wise, returning one row per zero-based position."""
    exploded = vectors.select(
        *SERIES_KEYS, posexplode_outer("cpu_times").alias("place", "cpu_time")
    )
    return exploded.groupBy(*SERIES_KEYS, "place").agg(
        F.sum("cpu_time").alias("cpu_time")
    )


def slowest_iteration_causes(samples: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` functions by excess CPU time in each series' slowest iteration.

    Excess is measured against the function's mean over the other iterations.
    """
    vectors = cpu_vectors(samples, min_iterations=2)
    iteration = (top_by_score("place", "cpu_time")["place"] + 1).alias("iteration")
    slowest_iterations = _iteration_totals(vectors).groupBy(*SERIES_KEYS).agg(iteration)
    iteration_time = element_at("cpu_times", col("iteration"))
    baseline_time = (col("cpu_time") - iteration_time) / (col("n_iterations") - 1)
    comparison = with_computed_columns(
        null_safe_join(vectors, slowest_iterations, SERIES_KEYS),
        cpu_time=iteration_time,
        usual_cpu_time=baseline_time,
    ).withColumn("excess", col("cpu_time") - col("usual_cpu_time"))
    excess = round_for_ranking("excess")
    causes = comparison.filter(excess > 0)
    return top_k_per_group(
        causes, SERIES_KEYS, [excess.desc(), FUNCTION_COLUMN], k, "cause_rank"
    ).select(
        *SERIES_KEYS,
        "cause_rank",
        "iteration",
        FUNCTION_COLUMN,
        "cpu_time",
        "usual_cpu_time",
        "excess",
    )


def noise_sources(samples: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` functions per series by contribution to total CPU time variance.

    variance_share is a function's covariance with the total divided by the total's variance.
    Shares sum to 1 across all functions in a series, showing which to stabilise to reduce noise.
    """
    vectors = stage(cpu_vectors(samples, min_iterations=3))
    ordered_totals = sort_array(collect_list(struct("place", "cpu_time")))["cpu_time"]
    series = (
        _iteration_totals(vectors)
        .groupBy(*SERIES_KEYS)
        .agg(ordered_totals.alias("totals"))
    )
    series = with_computed_columns(
        series.filter(array_value_range("totals") > TOLERANCE), d=deviations("totals")
    )
    series = with_computed_columns(series, squares=dot("d", "d")).drop("totals")
    shares = with_computed_columns(
        null_safe_join(vectors, series, SERIES_KEYS),
        variance_share=dot("cpu_times", "d") / col("squares"),
    )
    share = round_for_ranking("variance_share")
    top_functions = top_k_per_group(
        shares.filter(share > 0),
        SERIES_KEYS,
        [share.desc(), FUNCTION_COLUMN],
        k,
        "noise_rank",
    )
    return top_functions.select(
        *SERIES_KEYS, "noise_rank", FUNCTION_COLUMN, "average", "variance_share"
    )


def warmup_functions(samples: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find functions whose first-iteration CPU time exceeds ``factor`` times their later mean.

    This typically indicates compilation overhead or cold caches.
    """
    first_time = get("cpu_times", 0)
    later_mean = (col("cpu_time") - first_time) / (col("n_iterations") - 1)
    has_warmup = (
        first_time - greatest(lit(MIN_CPU_TIME), factor * later_mean) > TOLERANCE
    )
    return (
        cpu_vectors(samples, min_iterations=3)
        .filter(has_warmup)
        .select(
            *SERIES_FUNCTION_KEYS,
            first_time.alias("first_cpu_time"),
            later_mean.alias("later_cpu_time"),
            (first_time - later_mean).alias("warmup_cost"),
            try_divide(first_time, later_mean).alias("warmup_ratio"),
        )
    )


def drifting_functions(samples: DataFrame, min_r_squared: float = 0.8) -> DataFrame:
    """Find functions whose CPU time follows a linear trend over five or more iterations."""
    n = col("n_iterations").cast("double")
    iteration_sum_squares = n * (n * n - 1) / 12
    varying = cpu_vectors(samples, min_iterations=5).filter(
        array_value_range("cpu_times") > TOLERANCE
    )
    centered_times = transform("cpu_times", lambda cpu_time: cpu_time - col("average"))
    fitted = with_computed_columns(
        with_computed_columns(varying, offsets=centered_times),
        slope=dot("offsets", one_to("n_iterations")) / iteration_sum_squares,
        squares=dot("offsets", "offsets"),
    ).withColumn(
        "r_squared", col("slope") ** 2 * iteration_sum_squares / col("squares")
    )
    drifting = fitted.filter(round_for_ranking("r_squared") >= min_r_squared)
    return drifting.select(*SERIES_FUNCTION_KEYS, "average", "slope", "r_squared")


def intermittent_functions(samples: DataFrame) -> DataFrame:
    """Find functions missing from some iterations, whose statistics rely on zero-filled values."""
    row_counts = cpu_vectors(samples.withColumn("cpu_time", lit(1.0)))
    presence_flags = transform(
        "cpu_times", lambda n_rows: when(n_rows > 0, "1").otherwise("0")
    )
    presence = col("presence")
    with_presence = with_computed_columns(
        row_counts, presence=array_join(presence_flags, "")
    )
    return with_presence.filter(presence.contains("0")).select(
        *SERIES_FUNCTION_KEYS,
        presence,
        length(replace(presence, lit("0"))).alias("n_present"),
        instr(presence, "1").alias("first_iteration"),
        length(rtrim(presence, lit("0"))).alias("last_iteration"),
        length(array_max(split(presence, "1"))).alias("longest_gap"),
    )
