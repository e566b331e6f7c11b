"""Test queries on small synthetic trials against hand-calculated results, without reference SQL."""

from datetime import date, datetime
from math import exp, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studyloom.queries import catalog
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, with all other tables empty."""
    return lambda name, **tables: catalog()[name](
        spark, write_tables(tmp_path, **tables)
    )


def subjects(prefix, count, **columns):
    return [{"usubjid": f"{prefix}{number}", **columns} for number in range(count)]


def make_teaes(prefix, count, aeterm, **columns):
    return subjects(prefix, count, aeterm=aeterm, trtemfl="Y", **columns)


def make_pulse_readings(usubjid, *rows):
    column_names = ("vsdtc", "vsstresn", "visit")
    return [
        {"usubjid": usubjid, "vstestcd": "PULSE", **dict(zip(column_names, row))}
        for row in rows
    ]


def test_pooled_risk_ratios(run):
    """Arm vs placebo incidence is 3/4 vs 1/6 in study A and 1/2 vs 1/3 in B. C has no placebo."""
    group_sizes = {"AX": 4, "APlacebo": 6, "BX": 2, "BPlacebo": 3, "CX": 5}
    affected_counts = {"AX": 3, "APlacebo": 1, "BX": 1, "BPlacebo": 1, "CX": 5}
    dm = [
        s
        for g, n in group_sizes.items()
        for s in subjects(g, n, studyid=g[0], actarm=g[1:])
    ]
    adae = [
        event
        for group, n in affected_counts.items()
        for event in make_teaes(group, n, "RASH")
    ]
    arm_risk, placebo_risk = 1.8 + 0.6, 0.4 + 0.4
    ci_factor = exp(
        1.96 * sqrt(((96 - 30) / 100 + (12 - 5) / 25) / (arm_risk * placebo_risk))
    )
    assert_same_rows(
        run(
            "pooled_risk_ratios", dm=dm, adae=adae + make_teaes("BPlacebo", 1, "COUGH")
        ).collect(),
        [
            ("X", "RASH", 4, 2, 3.0, 3 / ci_factor, 3 * ci_factor),
            ("X", "COUGH", 0, 1, 0.0, None, None),
        ],
    )


def test_placebo_comparison(run):
    """With three subjects per arm, P(all k events in arm X) is 1/2, 1/5, 1/20 for k = 1, 2, 3."""
    dm = subjects("x", 3, actarm="X") + subjects("p", 3, actarm="Placebo")
    adae = (
        make_teaes("x", 3, "A")
        + make_teaes("x", 2, "B")
        + make_teaes("x", 2, "C")
        + make_teaes("x", 1, "D")
    )
    adae += make_teaes("p", 1, "E") + make_teaes("x", 1, "F") + make_teaes("p", 2, "F")
    result = run("placebo_comparison", dm=dm, adae=adae)
    assert_same_rows(
        collect_sorted_rows(result, "aeterm", "risk_difference", "p_value", "q_value"),
        [
            ("A", 1.0, 0.05, 0.05 * 6 / 1),
            ("B", 2 / 3, 0.2, 0.2 * 6 / 3),
            ("C", 2 / 3, 0.2, 0.2 * 6 / 3),
            ("D", 1 / 3, 0.5, 0.5 * 6 / 4),
            ("F", -1 / 3, 0.95, 1.0),
            ("E", -1 / 3, 1.0, 1.0),
        ],
    )


def test_time_to_first_teae(run):
    """A subject censored on the day of an event remains in that day's risk set."""
    end_days = {"a": 9, "b": 3, "c": 9, "d": 9, "e": 6}
    dm = [
        {
            "usubjid": usubjid,
            "actarm": "X",
            "rfxstdtc": "2023-01-02",
            "rfendtc": f"2023-01-0{end_day}",
        }
        for usubjid, end_day in end_days.items()
    ]
    onsets = [("a", 3), ("a", 4), ("c", 1), ("c", 5), ("e", 7)]
    adae = [
        {"usubjid": s, "trtemfl": "Y", "aestdtc": f"2023-01-0{day}"}
        for s, day in onsets
    ]
    assert_same_rows(
        run("time_to_first_teae", dm=dm, adae=adae).drop("actarm").collect(),
        [
            (2, 5, 1, 1, 4 / 5),
            (4, 3, 1, 0, 8 / 15),
            (5, 2, 0, 1, 8 / 15),
            (8, 1, 0, 1, 8 / 15),
        ],
    )


def test_demographics_medians(run):
    ages_by_study = {"A": [17, 18, 50, 71, None], "B": [30, 30, 90]}
    dm = [
        {
            "usubjid": f"{study}{n}",
            "studyid": study,
            "arm": "X",
            "armcd": "X",
            "age": age,
        }
        for study, ages in ages_by_study.items()
        for n, age in enumerate(ages)
    ]
    summary = run("demographics_summary", dm=dm).filter("level IN ('study', 'all')")
    assert_same_rows(
        collect_sorted_rows(
            summary, "studyid", "n_subjects", "n_18_to_50", "mean_age", "median_age"
        ),
        [("A", 5, 2, 39.0, 34.0), ("B", 3, 2, 50.0, 30.0), (None, 8, 4, 306 / 7, 30.0)],
    )


def test_enrolment_by_month(run):
    periods = [("2022-12-31", "2023-03-01"), ("2023-01-05", "2023-01-05")]
    periods += [("2023-01-09", "2022-01-01"), ("2023-02", "2023-09-01")]
    dm = [
        {"usubjid": start, "studyid": "A", "rfstdtc": start, "rfendtc": end}
        for start, end in periods
    ]
    assert collect_sorted_rows(run("enrolment_by_month", dm=dm).drop("studyid")) == [
        (date(2022, 12, 1), 1, 0, 1, 1),
        (date(2023, 1, 1), 2, 1, 3, 2),
        (date(2023, 2, 1), 0, 0, 3, 2),
        (date(2023, 3, 1), 0, 1, 3, 1),
    ]


def test_frequent_term_sets(run):
    """A minimum support of 1% of 501 subjects is 5.01, so a term set needs six subjects, not five."""
    adae = (
        make_teaes("s", 501, "A")
        + make_teaes("s", 7, "B")
        + 2 * make_teaes("s", 6, "C")
        + make_teaes("s", 5, "D")
    )
    assert collect_sorted_rows(run("frequent_term_sets", adae=adae)) == [
        (["A", "B"], 2, 7, 7 / 501),
        (["A", "B", "C"], 3, 6, 6 / 501),
        (["A", "C"], 2, 6, 6 / 501),
        (["B", "C"], 2, 6, 6 / 501),
    ]


def test_event_version_history(run):
    received_at = datetime(2023, 1, 1)
    tied_amended_at = datetime(2023, 3, 1)
    first_amended_at = datetime(2023, 2, 1)
    amendments = [
        {
            "amendment_id": 8,
            "row_id": 1,
            "amended_at": tied_amended_at,
            "is_deleted": True,
        },
        {
            "amendment_id": 7,
            "row_id": 1,
            "amended_at": tied_amended_at,
            "aeterm": "B",
            "aesev": "MILD",
        },
        {"amendment_id": 9, "row_id": 1, "amended_at": first_amended_at, "aeterm": "A"},
    ]
    history = run(
        "event_version_history", adae=[{"aeterm": "A"}], ae_amendments=2 * amendments
    )
    columns = "version_no", "amendment_id", "valid_from", "valid_to", "changed_columns"
    assert collect_sorted_rows(history, *columns) == [
        (1, None, received_at, first_amended_at, []),
        (2, 9, first_amended_at, tied_amended_at, []),
        (3, 7, tied_amended_at, tied_amended_at, ["aesev", "aeterm"]),
        (4, 8, tied_amended_at, None, ["aesev", "aeterm"]),
    ]


def test_overall_survival(run):
    deaths = [("0", "1-20-2023"), ("0", "1-15-2023"), ("1", "1-9-2023")]
    survival = run(
        "survival_records",
        dm=[*subjects("1-", 4, rfxstdtc="2023-01-10"), {"usubjid": "untreated"}],
        manual_map=[{"collected_value": "Dead", "term_value": "DEATH"}],
        ds_raw=[
            {
                "study": "S1",
                "patnum": patnum,
                "it_dsdecod": "Dead",
                "it_dsstdat": death_date,
            }
            for patnum, death_date in deaths
        ],
        adae=[{"usubjid": "1-2", "aestdtc": "2023-01-31"}],
    )
    assert collect_sorted_rows(
        survival, "usubjid", "died", "survival_days", "seen_after_death"
    ) == [
        ("1-0", True, 6, True),
        ("1-1", True, 0, False),
        ("1-2", False, 22, False),
        ("1-3", False, 1, False),
    ]


def test_site_reporting_rates(run):
    """The study reporting rate is 0.5, so the standard error for a site of 16 subjects is 1/8."""
    reporting_counts = {"a": 1, "b": 2, "c": 16, "d": 13}
    dm = [
        s
        for site in reporting_counts
        for s in subjects(site, 16, actarm="X", siteid=site)
    ]
    adae = [
        event
        for site, n in reporting_counts.items()
        for event in 2 * make_teaes(site, n, None)
    ]
    rates = run("site_reporting_rates", dm=dm, adae=adae)
    assert collect_sorted_rows(rates, "siteid", "study_rate", "z_score", "is_low") == [
        ("a", 0.5, -3.5, True),
        ("b", 0.5, -3.0, False),
        ("c", 0.5, 4.0, False),
        ("d", 0.5, 2.5, False),
    ]


@pytest.mark.parametrize("settings", [[], ["as_if_large"]])
def test_vitals_change_from_baseline(run, request, settings):
    """One subject changes from 62 to 70, averaged over several readings, and another from 80 to 82."""
    list(map(request.getfixturevalue, settings))
    baseline_candidates = [
        ("2023-01-01", 99.0),
        ("2023-01-05T08:00", 60.0),
        ("2023-01-05T20:00", 64.0),
    ]
    post_baseline = [("2023-02-01", 60.0, "V"), *[("2023-02-02", 72.0, "V")] * 5]
    vs = make_pulse_readings(
        "s0", *baseline_candidates, *post_baseline
    ) + make_pulse_readings("s2", ("2023-02-01", 50.0, "V"))
    vs += make_pulse_readings(
        "s1", ("2023-01-04", 80.0, "V"), ("2023-01-06", 82.0, "V")
    )
    dm = subjects("s", 3, actarm="X", rfxstdtc="2023-01-05")
    assert_same_rows(
        run("vitals_change_from_baseline", dm=dm, vs=vs).collect(),
        [("X", "PULSE", "V", 2, 71.0, 76.0, 5.0, sqrt(18))],
    )


def test_vitals_before_serious_events(run):
    readings = [
        ("2023-01-31", 1.0),
        ("2023-02-01", 60.0),
        *[("2023-03-01T23:59", 90.0)] * 2,
    ]
    onsets = [
        ("Y", "2023-03-01"),
        ("Y", "2023-03-02"),
        ("N", "2023-03-01"),
        ("Y", "2023-03"),
    ]
    result = run(
        "vitals_before_serious_events",
        vs=make_pulse_readings("a", *readings, ("2023-03-02", 30.0))
        + make_pulse_readings("b", *readings),
        adae=[
            {"usubjid": "a", "aeser": flag, "aestdtc": onset} for flag, onset in onsets
        ],
    )
    assert collect_sorted_rows(result.drop("usubjid", "vstestcd")) == [
        (1, 3, 60.0, 80.0, 90.0, date(2023, 3, 1)),
        (2, 3, 30.0, 70.0, 90.0, date(2023, 3, 2)),
    ]


def test_compound_questions_require_single_event_matching_all_conditions(run):
    events = [
        ("a", "Mild", "headache"),
        ("b", "MILD", "RASH"),
        ("b", "SEVERE", "HEADACHE"),
    ]
    answers = run(
        "answer_compound_questions",
        adae=[dict(zip(("usubjid", "aesev", "aeterm"), event)) for event in events],
        questions=[
            {"question": q} for q in ("Mild headache?", "headache", "severe rash", "hm")
        ],
    )
    assert dict(collect_sorted_rows(answers, "question_id", "n_subjects")) == {
        1: 1,
        2: 2,
        3: 0,
        4: None,
    }


def test_duplicate_records_reference_lowest_row_id(run):
    ex = [
        {"row_id": n, "extrt": "X", "received_at": datetime(2023, 1, 10 - n)}
        for n in (5, 2, 9)
    ]
    duplicates = run(
        "double_entries", ex=[*ex, {"row_id": 1, "extrt": "x"}], adae=[{}, {}]
    )
    assert collect_sorted_rows(duplicates) == [
        ("adae", 2, 1, 2),
        ("ex", 5, 2, 3),
        ("ex", 9, 2, 3),
    ]


def test_legacy_disposition_changes(run):
    """Under the legacy rule, a null reason matches the first terminology entry without a synonym."""
    reasons = [
        {"it_dsdecod": "Done"},
        {},
        {"othersp": "lab visit"},
        {"it_dsdecod": "Done"},
    ]
    changes = run(
        "legacy_disposition_changes",
        study_ct=[{"term_value": "COMPLETED", "collected_value": "Done"}],
        ds_raw=[{"study": "S1", "patnum": "1", **reason} for reason in reasons],
    )
    assert collect_sorted_rows(
        changes, "row_id", "change", "dsseq", "legacy_dsseq"
    ) == [
        (2, "added", None, 2),
        (3, "recoded", 2, 3),
        (4, "renumbered", 3, 4),
    ]


def test_profile_includes_undeclared_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    dm = build_arrow_table("dm", [{}, {}]).append_column(
        "site.note", pa.array(["", "NA"])
    )
    pq.write_table(dm, f"{data_dir}/dm.parquet")
    profile = catalog()["profile_domains"](spark, data_dir).filter(
        "column_name = 'site.note'"
    )
    assert collect_sorted_rows(profile) == [("dm", "site.note", 2, 19, 0, 1, 1, 2)]


def test_duplicate_subject_counts_once_in_overall_denominator(run):
    dm = subjects("s", 4, actarm="Placebo") + subjects("s", 1, actarm="Low Dose")
    report = run(
        "teae_summary", dm=dm, adae=make_teaes("s", 1, "RASH", actarm="Placebo")
    )
    assert collect_sorted_rows(report, "placebo", "total") == [("1 (25%)", "1 (25%)")]


class TestTenThousandArms:
    """Each arm has one subject. The subjects in the placebo arm and the last arm have a rash."""

    N_ARMS = 10_002

    @pytest.fixture
    def trial(self):
        arms = ["Placebo", *(f"arm {number}" for number in range(1, self.N_ARMS))]
        dm = [{"usubjid": arm, "actarm": arm, "studyid": "A"} for arm in arms]
        events = ({"usubjid": arm, "actarm": arm} for arm in (arms[0], arms[-1]))
        return {
            "dm": dm,
            "adae": [{**event, "aeterm": "RASH", "trtemfl": "Y"} for event in events],
        }

    @pytest.mark.parametrize(
        "name", ["placebo_comparison", "pooled_risk_ratios", "shrunken_safety_signals"]
    )
    def test_every_arm_is_compared(self, run, trial, name):
        counts = run(name, **trial).groupBy("n_arm", "n_placebo").count()
        assert collect_sorted_rows(counts) == [(0, 1, self.N_ARMS - 2), (1, 1, 1)]

    def test_every_arm_has_confidence_interval(self, run, trial):
        counts = run("arm_incidence_with_ci", **trial).groupBy("n", "ci_high").count()
        assert_same_rows(counts.collect(), [(0, 0.975, self.N_ARMS - 2), (1, 1.0, 2)])

    def test_teae_summary_handles_events_in_every_arm(self, run, trial):
        arms = (subject["actarm"] for subject in trial["dm"])
        adae = [{"usubjid": arm, "actarm": arm, "trtemfl": "Y"} for arm in arms]
        report = run("teae_summary", dm=trial["dm"], adae=adae)
        assert collect_sorted_rows(report, "low_dose", "placebo", "total") == [
            ("0 (0.0%)", "1 (100%)", "10002 (100%)")
        ]


@pytest.mark.usefixtures("as_if_large")
class TestDominantGroups:
    def test_skewed_site_members_are_numbered_in_first_seen_order(self, run):
        dm = subjects("big", 900, siteid="1") + subjects("small", 1, siteid="2")
        adae = [
            {"usubjid": subject["usubjid"], "aeterm": "Dizziness"}
            for subject in dm[::-1]
        ]
        members = run("site_cohort_members", dm=dm, adae=2 * adae)
        expected = [
            *(("1", n, f"big{900 - n}") for n in range(1, 901)),
            ("2", 1, "small0"),
        ]
        assert collect_sorted_rows(members, "siteid", "list_no", "usubjid") == expected

    def test_co_onset_pairs_for_skewed_subject_stay_within_seven_days(self, run):
        days = [
            date.fromordinal(719_000 + offset).isoformat() for offset in range(1500)
        ]
        adae = [event for day in days for event in make_teaes("s", 1, day, aestdtc=day)]
        expected = [
            (day, later_day, 1)
            for n, day in enumerate(days)
            for later_day in days[n + 1 : n + 8]
        ]
        assert (
            collect_sorted_rows(run("terms_starting_together", adae=adae)) == expected
        )
