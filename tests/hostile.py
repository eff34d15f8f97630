"""A copy of the standard tables with extra rows covering the edge cases their schemas allow.

All added rows, names and malformed lines are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NaN",
    "UNKNOWN",
    "a§§b§§c",
    "it's",
    "back\\slash",
    "${x}",
    "😀",
    "￦",
    "a\nb",
]
EDGE_CASE_NUMBERS = [
    " 12.5 ",
    "+3.0",
    "7.",
    ".5",
    "1.2e+03",
    "1e999",
    "-0",
    "0x1F",
    "１２",
    "5\n",
    "\t5",
]


def _format_csv_line(**overrides: str) -> str:
    fields = [
        "1",
        "2017-01-31",
        "male",
        "0",
        *["No"] * 2,
        "3",
        *["No"] * 12,
        "9.5",
        "20",
        "Yes",
    ]
    field_indices = {"id": 0, "day": 1, "text": 2, "whole": 3, "total": 20, "churn": 21}
    for name, value in overrides.items():
        fields[field_indices[name]] = value
    return ",".join(fields)


def _lines(header: str) -> list[dict]:
    texts = [
        '"a,b"',
        '""',
        '""""',
        '"say ""hi"""',
        '"NA"',
        " NA",
        'st"ray',
        '"open',
        '"a"b',
    ]
    texts += [' "a"', "#note", "back\\", "a\rb", '"' + 'x""' * 20_000 + '"']
    lines = [
        header,
        header,
        "",
        " ",
        "," * 21,
        "," * 22,
        _format_csv_line(churn='"Yes"'),
    ]
    lines += [_format_csv_line(text=text) for text in texts]
    lines += [
        _format_csv_line(total=text) for text in EDGE_CASE_NUMBERS if "\n" not in text
    ]
    lines += [
        _format_csv_line(whole=text)
        for text in ["2147483648", "-2147483648", " +7 ", "1.0", "1e2"]
    ]
    lines += [_format_csv_line(id=text) for text in ["9223372036854775808", '"42"']]
    dates = ["2017-02-30", "2017-1-5", " 2017-01-31", "2016-02-29"]
    lines += [_format_csv_line(day=text) for text in dates]
    files = {
        "odd & 100% = new.csv": lines,
        "007": ["not a header", _format_csv_line()],
        "_only": [header],
    }
    numbered_lines = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    return [
        {"line_id": -1 - i, "file_name": name, "line_no": line_no, "line_text": text}
        for i, (name, line_no, text) in enumerate(numbered_lines)
    ]


def _make_score_log_rows() -> list[dict]:
    outcomes_by_model = {
        "one row": [(0.5, "Yes")],
        "no finite score": [(NAN, "Yes"), (INF, "No"), (None, "No")],
        "only leavers": [(0.1, "Yes"), (0.25, "Yes")],
        "": [
            (-0.0, "No"),
            (0.0, "Yes"),
            (-0.00001, "No"),
            (0.00005, None),
            (0.00015, "Yes"),
        ],
        'a|b "c"': [
            (0.12345, "Yes"),
            (0.12355, "No"),
            (1234567.5, "No"),
            (-2.5, "Yes"),
        ],
        "two\r\nlines/..": [(0.1, "No")] * 7
        + [(0.2, "Yes"), (0.9, "No"), (0.9, "Yes")],
        "tied best": [(0.9, "Yes"), (0.8, "No"), (0.7, "Yes"), (0.6, "No")],
        "equal steps": [(i / 10, churn) for i in range(11) for churn in ("Yes", "No")],
    }
    return [
        {
            "score_name": name,
            "score": score,
            "churn": churn,
            "full_dt": day,
            "contract_id": None,
        }
        for name, outcomes in outcomes_by_model.items()
        for (score, churn), day in zip(
            outcomes, [date(2016, 6, 30), None, date(2016, 7, 1)] * 9
        )
    ]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Write each table and its edge-case rows as several Parquet files; return the directory."""
    template_rows = {
        path.stem: pq.read_table(path).slice(0, 1).to_pylist()[0]
        for path in Path(source_dir).glob("*.parquet")
    }
    dates = [date(2017, 6, 30), date(2018, 1, 31)]
    load_ts = datetime(2018, 1, 1, tzinfo=UTC)
    keys = [
        {"contract_id": i, "full_dt": dates[i % 2], "bpartner_id": 1} for i in range(22)
    ]
    contract_rows = [
        key
        | {
            "load_ts": load_ts,
            "cob_region": text,
            "bil_amount": amount,
            "dun_level_lst": level,
        }
        for key, text, amount, level in zip(
            keys,
            EDGE_CASE_TEXTS * 2,
            [-0.0, 0.0, NAN, -INF, 1e12, -99999.0] * 4,
            [None, -(2**31)] * 11,
        )
    ]
    null_row = dict.fromkeys(template_rows["population_train"])
    extra_rows_by_table = {
        "contract_base": contract_rows + contract_rows[:1] * 300,
        "population_train": keys + keys[:3] + [null_row] * 20,
        "population_score": keys + [null_row] * 2,
        "partner_slices": [
            {"bpartner_id": 1, "validfrom_dt": start, "validto_dt": end}
            for start, end in [
                (dates[0], dates[0]),
                (dates[1], dates[0]),
                (dates[0], None),
            ]
            * 2
        ],
        "subscribers": [
            {
                "subscriber_id": i,
                "full_dt": day,
                "gender": text,
                "total_charges": number,
            }
            for i, (day, text, number) in enumerate(
                zip([None, *dates] * 8, EDGE_CASE_TEXTS * 2, EDGE_CASE_NUMBERS * 2)
            )
        ],
        "subscriber_lines": _lines(template_rows["subscriber_lines"]["line_text"]),
        "backtest": _make_score_log_rows(),
        "variable_dictionary": [
            {
                "entry_no": 900,
                "raw_var": "bpa_gender",
                "var_def_en": " one ",
                "var_def_de": " \t",
            },
            {"entry_no": 901, "raw_var": "prd_name", "var_def_en": "😀" * 34 + " b c"},
        ],
        "model_columns": [],
        "model_nodes": [],
    }
    for name, rows in extra_rows_by_table.items():
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        extra = pa.Table.from_pylist(
            [template_rows[name] | row for row in rows], original.schema
        )
        midpoint = original.num_rows // 2
        (target_dir / f"{name}.parquet").mkdir()
        for part_index, part in enumerate(
            [original[midpoint:], extra, original[:midpoint]]
        ):
            pq.write_table(
                part, target_dir / f"{name}.parquet" / f"part-{part_index}.parquet"
            )
    return str(target_dir)
