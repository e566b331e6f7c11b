"""Synthetic clinical study with edge-case values in every column.

The value pools are small, so ties, duplicates and overlaps are common. The data is skewed: one
subject has a third of all records. The dates, CSV lines and JSON strings include deliberately
malformed values.
"""

import random
from datetime import date, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")

STUDIES = ["ALPHA01", "ALPHA01", "BETA-007", "BETA-007", "ÉTUDE/X=1", "010", "", None]
ARMS = [
    *["Placebo", "Low Dose", "High Dose"] * 4,
    "Screen Failure",
    "PLACEBO",
    "Total",
    "",
    None,
]
ORGAN_CLASSES = [
    "CARDIAC DISORDERS",
    "Cardiac Disorders",
    "NERVOUS SYSTEM DISORDERS",
    "NA",
    "",
    None,
]
TERMS = [
    *["DIZZINESS", "HEADACHE", "RASH", "NAUSEA"] * 3,
    *[
        "dizziness",
        "DIZINESS",
        "RASH ",
        "DÉJÀ VU",
        "DEJÀ VU",
        "Ａ",
        "\U0001f912",
        "NA",
        "",
        None,
    ],
    'PAIN, "SHARP"\r\nleft\\right',
]
SEVERITIES = [*["MILD", "MODERATE", "SEVERE"] * 2, "Moderate", "FATAL", "", None]
FLAGS = ["Y", "Y", "Y", "Y", "N", "y", None]
VISITS = ["Baseline", "Week 4", "Week 26", "Week 2", "week 4", "", None]
TIMES = [
    "",
    "",
    "",
    "T08:30:15",
    "T08:30",
    "T",
    " 23:59:59.5+02:00",
    "T24:00:00",
    "T08:30:60",
]
BAD_DATES = [
    *[None, "", "NA", "2023", "2023-04", "2023---07T08:42", "2023-02-30", "2023/04/07"],
    *[
        "2023-4-7  ",
        " 2023-04-07",
        "0000-01-01",
        "2023-13-01",
        "not recorded",
        "２０２３-04-07",
    ],
]
BAD_FORM_DATES = [
    None,
    "",
    "NA",
    "02-30-2023",
    "2023-04-07",
    "04-UN-2023",
    "4-7-23",
    "1-1-0000",
]
DISPOSITION_TERMS = [
    "Done",
    "Died",
    "Fatal",
    "Side Effect",
    "Drawn",
    "Preferred",
    "done",
    "NA",
    "",
    None,
]
FREE_TEXTS = [
    "moved away",
    " Moved away ",
    'said "no",\nthen left\\',
    "\ttab\r",
    "NA",
    "",
    None,
]
QUESTIONS = [
    *[
        "severe or mild headache",
        "Any DIZZINESS?",
        "heartburn",
        "moderate cardiac dizziness",
    ],
    *[
        "intensity of rash",
        "administration  site",
        "nausea",
        "serious events",
        "",
        None,
    ],
]
CSV_LINES = [
    *[
        "AESEQ,USUBJID",
        '"AESEQ","USUBJID"',
        "1,a,b,c,d,e,f",
        '"2","","NA",NA,,"x,""y""",\\',
    ],
    *[
        "1,a,b,c,d,e",
        "1,a,b,c,d,e,f,",
        '1,a"b,c,d,e,f,g',
        '1,"a,b,c,d,e,f',
        '1,"a"x,b,c,d,e,f',
    ],
    *[
        ",,,,,,",
        " 1,a,b,c,d,e,f",
        "1234567890,a,b,c,d,e,f",
        "007, a ,b,c,d,e,f\n",
        "",
        None,
    ],
]
FILTER_SPECS = [
    '{"target_column": "AETERM", "filter_value": "d\\u00e9j\\u00e0 vu"}',
    '\n {"filter_value":"moderate","target_column":"AESEV","more":{"a":1,"a":2}}\t',
    '{"target_column": 5, "filter_value": "rash ", "target_column": "AETERM"}',
    '{"target_column": "AESOC", "filter_value": ""}',
    '{"target_column": "AETERM", "filter_value": "straße"}',
    '{"target_column": "aeterm", "filter_value": "RASH"}',
    '{"target_column": "AETERM", "filter_value": 5}',
    '{"target_column": "AETERM", "filter_value": "RASH", "filter_value": null}',
    '{"target_column": "AETERM", "filter_value": ["RASH"]}',
    '{"TARGET_COLUMN": "AETERM", "filter_value": "RASH"}',
    '{"target_column": "AETERM", "filter_value": "RASH"} thanks',
    '{"target_column": "AETERM", "filter_value": "RASH"}, {"end_mark": ""}]',
    '{"target_column": "AETERM", "filter_value": "RASH",}',
    '{"target_column": "AETERM", "filter_value": "RASH", "score": NaN}',
    '[{"target_column": "AETERM", "filter_value": "RASH"}]',
    "{'target_column': 'AETERM', 'filter_value': 'RASH'}",
    *["{}", "{}{}", "null", "5", '"text"', '""', '{"target_column": "AE', "", None],
]


def generate_edge_case_study(
    seed: int = 0, n_subjects: int = 70
) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_date() -> date:
        return date(2023, 11, 1) + timedelta(rng.randrange(150))

    def random_dtc(offset_days: int = 0) -> str | None:
        if rng.random() < 0.15:
            return pick(BAD_DATES)
        return (random_date() + timedelta(offset_days)).isoformat() + pick(TIMES)

    def random_form_date() -> str | None:
        day = random_date()
        formatted_dates = [
            f"{day:%m-%d-%Y}",
            f"{day.month}-{day.day}-{day.year} (by\nphone)",
        ]
        return pick(BAD_FORM_DATES if rng.random() < 0.25 else formatted_dates)

    def random_timestamp() -> datetime:
        return datetime(pick([2023, 2024]), pick([1, 7]), 1) + timedelta(
            seconds=pick([-1, 0, 9])
        )

    def random_patnum(min_number: int = 1) -> str:
        return (
            "0"
            if rng.random() < 1 / 3
            else str(rng.randrange(min_number, n_subjects + 3))
        )

    def random_usubjid(min_number: int = 1) -> str | None:
        return (
            pick([None, "", "NA"])
            if rng.random() < 0.08
            else f"01-{random_patnum(min_number)}"
        )

    def random_ids(count: int) -> list[int]:
        """Return unique IDs in random order, including negative and widely spaced values."""
        return [
            n * 2**40 if n % 3 == 0 else n
            for n in rng.sample(range(-50, 2 * count), count)
        ]

    def random_adverse_event() -> dict:
        """Generate an adverse event record. A third of the subjects never have one."""
        return {
            "usubjid": random_usubjid(min_number=n_subjects // 3),
            "actarm": pick([*ARMS, "2.5 mg `open`"]),
            "aesoc": pick(ORGAN_CLASSES),
            "aeterm": pick(TERMS),
            "aesev": pick(SEVERITIES),
            "aeser": pick(FLAGS),
            "trtemfl": pick(FLAGS),
            "aestdtc": random_dtc(),
            "aeendtc": random_dtc(-50),
        }

    adae = [
        {"row_id": row_id, **random_adverse_event(), "received_at": random_timestamp()}
        for row_id in random_ids(520)
    ]
    amended_ids = [row["row_id"] for row in adae[:25]] + [
        10_001,
        10_002,
        10_003,
        10_004,
    ]
    amendments = [
        {
            "amendment_id": amendment_id,
            "row_id": pick(amended_ids),
            "amended_at": random_timestamp(),
        }
        | pick([{"is_deleted": True}, random_adverse_event(), random_adverse_event()])
        for amendment_id in random_ids(70)
    ]
    vs = [
        {
            "usubjid": random_usubjid(),
            "vstestcd": pick(["PULSE", "PULSE", "TEMP", "", None]),
            "visit": pick(VISITS),
            "vsdtc": random_dtc(-20),
            "vsstresn": pick(
                [36.6, 60.0, 72.0, 72.0, 88.5, -3.0, 0.0, NAN, INFINITY, None]
            ),
            "vsstresc": pick(["72", "NOT DONE", "", None, None]),
            "received_at": random_timestamp(),
        }
        for _ in range(900)
    ]
    return {
        "dm": [
            {
                "usubjid": usubjid,
                "studyid": pick(STUDIES),
                "siteid": pick(["1", "2", None]),
                "age": pick([17.0, 17.9, 18.0, 33.0, 50.0, 50.5, 81.0, NAN, None]),
                "sex": pick(["F", "F", "M", "M", "U", None]),
                "race": pick(["ASIAN", "WHITE", None]),
                "country": pick(["FRA", "NA", None]),
                "armcd": pick(["Pbo", "Lo", "Hi", "Scrnfail", None]),
                "arm": pick(ARMS),
                "actarm": pick(ARMS),
                "rfstdtc": random_dtc(-60),
                "rfendtc": random_dtc(60),
                "rfxstdtc": random_dtc(-60),
                "rfxendtc": random_dtc(60),
            }
            for usubjid in ["", "NA", *(f"01-{number}" for number in range(n_subjects))]
        ],
        "ds_raw": [
            {
                "row_id": row_id,
                "study": pick(
                    [*["ALPHA01"] * 12, "A2B01", "ALPHA01\n", "GAMMA", "", None]
                ),
                "patnum": pick([*[random_patnum()] * 9, None]),
                "form": pick(["DISC1", "DISC1", "DISC1", "disc1", None]),
                "instance": pick(VISITS),
                "it_dsterm": pick(FREE_TEXTS),
                "it_dsdecod": pick(DISPOSITION_TERMS),
                "othersp": pick(["lab visit", "NA", "", None, None]),
                "dsdtcol": random_form_date(),
                "it_dsstdat": random_form_date(),
                "received_at": random_timestamp(),
            }
            for row_id in random_ids(240)
        ],
        "ex": [
            {
                "row_id": row_id,
                "usubjid": random_usubjid(),
                "extrt": pick(["DRUG", "Placebo patch", "PLACEBO", None]),
                "exdose": pick([0.0, 2.5, 10.0, 10.0, 40.0, -1.0, NAN, None]),
                "exstdtc": pick(
                    [random_dtc(), random_dtc(), "2023-11-01", "2023-11-01T"]
                ),
                "exendtc": pick([*[random_dtc(20)] * 15, "2029-12-31"]),
                "received_at": random_timestamp(),
            }
            for row_id in random_ids(300)
        ],
        "vs": vs + [row | {"received_at": random_timestamp()} for row in vs[:150]],
        "adae": adae
        + [row | {"row_id": 20_000 + n} for n, row in enumerate(adae[:9] + adae[:3])],
        "ae_amendments": amendments + amendments[:20],
        "ae_export_lines": [
            {"file_name": "a.csv", "line_text": line} for line in CSV_LINES
        ],
        "questions": [
            {
                "question_id": question_id,
                "question": pick(QUESTIONS),
                "reviewed_column": pick(["AESEV", "AESEV", "AETERM", None]),
                "reviewed_value": pick(["MILD", "MODERATE", "DIZZINESS", None]),
            }
            for question_id in random_ids(60)
        ],
        "filter_specs": [{"spec_json": text} for text in FILTER_SPECS],
        "study_ct": [
            {
                "entry_no": entry_no,
                "term_value": term,
                "collected_value": collected,
                "term_synonyms": synonym,
                "term_preferred_term": "Preferred",
            }
            for entry_no, term, collected, synonym in [
                (9, "OTHER", "Done", "Died"),
                (1, "COMPLETED", "Done", None),
                (2, "DEATH", "Died", "Fatal"),
                (5, "ADVERSE EVENT", None, "Side Effect"),
            ]
        ],
        "manual_map": [
            {"collected_value": "Drawn", "term_value": "RANDOMIZED"},
            {"collected_value": "Drawn", "term_value": "OTHER"},
            {"collected_value": "Fatal", "term_value": "ADVERSE EVENT"},
        ],
    }
