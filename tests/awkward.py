"""Edge-case rows for every rule. All of the data, including the corrupt reports, is synthetic."""

from tests.building import (
    HEADER,
    NAN,
    at,
    entry,
    make_export,
    line,
    make_series_lines,
    report,
    sample,
)

RUN = "2021_8_19_9_0_LAB_Q1_IT3_TEST900_vec__Vec_vec"
DUPLICATE_SERIES_RUNS = (
    "2021_8_19_9_1_LAB_Q2_IT2_TEST901_a",
    "2021_8_19_9_2_LAB_TEST0901_IT0_Q2",
)
OTHER_RUNS = (
    "2021_8_12_9_0_LAB_Q1_IT1_TEST900x_b",
    "2021_8_11_9_0_LAB_Q1_IT1_TEST902_again_2021_8_19",
    "2021_8_19_QUICK_ITEMS_Q02_IT2_TEST0",
    "manual_2021_8_19_Q4_IT1_TEST903",
    "2021_8_19_LAB_Q5_IT99999999999_TEST904",
    "2021_8_19_LAB_Q5_IT1_TEST99999999999999999999",
    "2021_8_19_LAB_q5_it1_test905",
    "2021_8_19_LAB_Q٥_IT1_TEST906",
)

EDGE_CASE_NAMES = (
    None,
    "null",
    "Function (Full)",
    "a|",
    "|a",
    "a|||b",
    '"quoted"',
    'back\\slash\\"',
    " padded ",
    "Café",
    "Café",
    "￿",
    "𝜆",
    "::bare",
    ".dot..ted::f(x.Y)",
    "a.B$12/0xAb::apply",
    "a.B$7/0x1$::apply",
    "x" * 6000 + '"',
)


def _runs() -> list:
    current_runs = [(name, True, at(0)) for name in (RUN, *DUPLICATE_SERIES_RUNS)]
    older_runs = [
        (name, True, at(-86_400 * (7 + n % 2))) for n, name in enumerate(OTHER_RUNS)
    ]
    return [*current_runs, *older_runs, (f"{RUN}.log", False, at(0))]


def _marks() -> list:
    intervals = {
        ("setup", 0): (-90_000, 500),
        ("setup", 1): (-200, 400),
        ("q1", 1): (0, 60),
        ("q1", 2): (50, 130.000001),
        ("Q1", 2): (50, 55),
        ("q1", 3): (300, 300),
        ("q1", 4): (None, 10),
        ("q1", 5): (20, None),
    }
    marks = [
        (RUN, *frame_key, kind, None if offset is None else at(offset))
        for frame_key, offsets in intervals.items()
        for kind, offset in zip(("begin", "end"), offsets, strict=True)
    ]
    return [
        *marks,
        *marks[:5],
        (RUN, "q1", 1, "end", at(30)),
        (RUN, "q1", 6, "BEGIN", at(1)),
    ]


def _raw_samples() -> list:
    untagged_offsets = (
        None,
        -100_000,
        -300,
        -1,
        0,
        50,
        55,
        59.999999,
        60,
        130,
        130.000001,
        400,
        500,
    )
    return [
        *(sample(RUN, "q1", 1, 1, function=name) for name in EDGE_CASE_NAMES),
        *(sample(RUN, None, 1, offset) for offset in untagged_offsets),
        *(sample(RUN, "q1", frame, 6) for frame in (None, -1, 0, 2, 2, 4)),
        *(
            sample(name, f"q{n}", 1, 3)
            for name in (*DUPLICATE_SERIES_RUNS, *OTHER_RUNS)
            for n in ("1", "2", "02")
        ),
        sample(RUN, "q1", 2, 11.000001, NAN),
        sample(RUN, "q1", 2, 12, None, "only null", thread_id=2),
        sample(RUN, "q1", 1, 13, 2.0, "no tier", t_ok=None, thread_id=None),
        sample(RUN, "q1", 1, 14, module_name=None, received_at=at(614)),
        sample(
            RUN, "Q1", 1, 15, module_name="[Dynamic code] ", received_at=at(615.000001)
        ),
        sample("unlisted", "q1", 1, 0, 0.0),
    ]


def _report_files() -> list:
    # The error message and the corrupt lines are synthetic.
    valid_report = report(
        ("a", 1), ("b", "2.5e-1"), ("a", "NaN"), ("", ""), ('""', '"3"'), ("end|", -1)
    )
    rows = (row.split("|||") for row in report(("a", 2)).split("\n"))
    reordered = "\r\n".join("|||".join(reversed(fields)) for fields in rows)
    quoted = report(
        ('"a|||b"', 1), (r'"say \"\\\" \x"', 1), ('"open', 1), ('in"side"', 1)
    )
    files = {
        "qa/it1.csv": valid_report,
        "qa/it2.csv": "\n  \r\n" + reordered + "   \n",
        "qa/it03.csv": quoted,
        "qa/it3.csv": valid_report.rstrip(),
        "qa/test0/it4.csv": HEADER,
        "qa/result.csv/part-0.csv": "half",
        "qa/result.csv/deeper/_SUCCESS": "",
        "qb/test007/it0.csv": valid_report,
        "qb/test007/it1.csv": report(("c", 1)),
        "qb/test8/it0.csv": valid_report,
        "qb/test99999999999999999999/it1.csv": valid_report,
        "qb/Test1/it1.csv": valid_report,
        "q c%20é/it1.csv": HEADER + "\n",
        "qd/it1.csv": valid_report,
        "qd/it99999999999.csv": valid_report,
        "qe/.hidden": "",
        "qf/it2.csv": "",
        "qf/it4.csv": " \n\n",
        "qg/test1/it1.csv": report(
            ("a", "1.5s"), ("a", " 1"), ("a", "1."), ("a|||b", 1), ("a", 1)
        ),
        "qg/test1/it2.csv": valid_report.replace("Module", "Function"),
        "qg/test1/it3.csv": "Error: no data\n\tsee the log\n",
        "qg/test1/it4.csv": valid_report.replace("Module", ""),
        **{f"qh/it{i}.csv": report(("a", 1 if i < 10 else 10)) for i in range(1, 13)},
        "qh/result.csv/_SUCCESS": "",
        "it1.csv": valid_report,
    }
    return [(path, at(0), text) for path, text in files.items()]


def _profile_samples() -> list:
    rising = [1, 2, 3, 4, 5, 7]
    falling = [9, 7, 6, 4, 3, 1]
    trends = {
        "up": rising,
        "up too": [2 * x for x in rising],
        "down": falling,
        "flat": [2] * 6,
    }
    return [
        *(
            line("qa", 0, 1 + n % 3, f, 1.0, function_short="f")
            for n, f in enumerate(EDGE_CASE_NAMES)
        ),
        *make_series_lines("qa", 5, {"tenth": [0.1] * 3, "tie": [1, 2, 6]}),
        *make_series_lines("qa", 5, {"Tie": [1, 2, 6], None: [6, 2, 1]}),
        *make_series_lines(
            "qa",
            6,
            {"tenth": [0.3] * 3, "tie": [30, 31, NAN], "calm": [250, 250, 250.01]},
        ),
        *make_series_lines("qb", 5, trends),
        *make_series_lines(
            "qb", 2**62, {**trends, "spike": [None, None, 90], "flat": [3] * 6}
        ),
        *make_series_lines("qc", 5, {"idle": [0, None, None, None, 0]}),
        *make_series_lines("qd", 7, {"long": [9, *[1] * 10, None, 1, 1.25, 1]}),
        *(
            line("qe", 5, 1, "cut", time)
            for time in (0.03, 0.05, 0.06, 0.06, NAN, NAN, None)
        ),
        line("qe", 5, 2, "no tier", 6.0, t_poor=None, t_ok=6.0, module_name=None),
        line(
            "qe", 5, 2, "too much", 1.0, t_over=1.0, function_short="", module_name=""
        ),
    ]


def _reexports() -> list:
    return [
        *[make_export(-1, 9, "qa", 5, 1, [entry("tie", 50), entry("tie", 50), None])]
        * 2,
        make_export(-2, 9, "qa", 5, 1, [entry("loser", 99)]),
        make_export(-3, 1, "qa", 5, 5, []),
        make_export(-4, 1, "qe", 5, 1, None),
        make_export(-5, 1, "qe", 5, 2, [None]),
        make_export(-6, 1, "qc", 5, 1, [entry(None, NAN), entry("idle", 1)]),
        make_export(-7, 1, "qnew", 1, 2, [entry("f", None)]),
    ]


EDGE_CASE_ROWS = {
    "profiler_runs": _runs(),
    "frame_marks": _marks(),
    "raw_samples": _raw_samples(),
    "report_files": _report_files(),
    "profile_samples": _profile_samples(),
    "report_reexports": _reexports(),
}
