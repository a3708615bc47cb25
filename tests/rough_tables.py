"""Build dirty and empty copies of the sample tables. All rows and bad values here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyforge.sources.schemas import SCHEMAS

TABLE_NAMES = (*SCHEMAS, "attendance")

# Columns that are never null, in addition to each table's first column.
NON_NULL_COLUMNS = {"order_id", "loan_id", "sheet", "source_file"}
# Tables that may contain duplicate rows.
TABLES_WITH_DUPLICATES = {
    "store_orders",
    "funding_rounds",
    "sector_mapping",
    "taxi_requests",
    "attendance",
    "employee_survey",
    "manager_survey",
    "country_lists",
    "cars",
    "lineitem",
}

EDGE_CASE_STRINGS = (
    'a "quoted", word',
    '"',
    "ends in a backslash \\",
    "  padded  ",
    " ",
    "tab\there",
    "line\nbreak",
    "carriage\r\nreturn\r",
    "#not a comment",
    "ünï😀code",
    " NA",
    "na",
)

# Column overrides by table. Each dict is applied to a copy of the table's first row.
EDGE_CASE_ROWS = {
    "store_orders": [
        *({"product_name": text} for text in EDGE_CASE_STRINGS),
        *(
            {"order_date": day}
            for day in ("29-02-2016", "29-02-2015", "1-2-2015", " 01-02-2015")
        ),
        *(
            {"order_date": day}
            for day in ("01-02-2015\n", "01/02/2015", "01-13-2015", "NA")
        ),
        {"order_date": "15-03-2017", "segment": "Consumer", "market": "EU"},
        {
            "sub_category": " tables ",
            "category": "",
            "cust_id": -1,
            "postal_code": "00042",
        },
        {
            "sub_category": "UNSOLD",
            "category": "UNSOLD",
            "profit": None,
            "sales_amount": None,
        },
        {"prod_id": "never counted", "quantity": None},
    ],
    "store_customers": [
        {"customer_region": " atlantic", "customer_name": None},
        {"customer_region": "", "customer_name": "Émile"},
    ],
    "films": [
        {"movie": "First of a tie", "tcollection": 9999.0, "ocollection": 999.0},
        {"movie": None, "tcollection": 9999.0, "ocollection": 999.0, "verdict": "hit "},
        {"lead_actor": "Newcomer", "tcollection": None},
    ],
    "companies": [
        *({"company_name": text} for text in EDGE_CASE_STRINGS),
        {
            "permalink": "/Org/Twin",
            "country_code": None,
            "category_list": "Nautical Kites",
        },
        {
            "permalink": "/org/twin",
            "country_code": "USA",
            "category_list": "NAUTICAL KITES|x",
        },
        {"permalink": "NA", "category_list": "|| Dyes |dyes|NA|"},
        *({"company_name": name} for name in ("a", "b", "ab", "abc")),
        *({"company_name": name} for name in ("abé", "ABÉ ", "xbé", "xyé")),
    ],
    "funding_rounds": [
        *(
            {
                "company_permalink": key,
                "funding_round_type": "venture",
                "raised_amount_usd": usd,
            }
            for key in ("/ORG/TWIN", " /org/twin", "NA", "na")
            for usd in (5e6, 5e6 + 1, 15e6, None)
        ),
        {"funding_round_permalink": "NA", "funding_round_type": "Venture"},
        {"funding_round_permalink": "", "funding_round_type": "NA"},
    ],
    "sector_mapping": [
        {
            "category_list": "0utical Kites",
            "health": 1,
            "manufacturing": 2,
            "blanks": None,
        },
        *(
            {"category_list": name, "health": 1}
            for name in ("Ba00", "0 0a0", "é0", "NA", "")
        ),
    ],
    "country_lists": [
        *(
            {"country_name": f" É{code} ", "country_code": code}
            for code in ("USA", "GBR", "IND")
        ),
        {"country_name": "ÉUSA", "country_code": "CAN"},
        {"country_name": None, "page_text": "éusa,éGbr\r éind   Éusa , \n\tno one"},
    ],
    "taxi_requests": [
        {"request_timestamp": timestamp, "drop_timestamp": timestamp}
        for timestamp in (
            "16/10/2016 0:30",
            "16-10/2016 12:00:00 am",
            "1/1/2016 12:59:59 Pm",
            "1/1/2016 0:30:00 AM",
            "1/1/2016 13:00:00 PM",
            "1/1/2016 1:00 PM",
            "1/1/2016 24:00",
            "1/1/2016 23:59:60",
            "1/1/2016 7:4",
            "30/2/2016 7:04",
            "1/1/16 7:04",
            "1/1/2016  7:04",
            "1/1/2016 7:04\n",
        )
    ],
    "loans": [
        *({"int_rate": rate} for rate in ("%1%2.5 %", "-.5%", "+7.")),
        *({"int_rate": rate} for rate in ("1e1", "NaN", "5d", "1 2", ".")),
        *(
            {"earliest_cr_line": month}
            for month in ("jan-17", "JAN-18", "June-11", "Jan-2011")
        ),
        *({"emp_length": years} for years in ("1 <", "<\n1", "007", "123 years", "<2")),
        {"emp_title": " ", "term": "months", "addr_state": "ny", "grade": "a "},
        {"loan_amnt": 0, "annual_inc": 0.0, "dti": -1.0},
        {"loan_amnt": -1, "annual_inc": -5.0, "dti": 400.0},
    ],
    "employees": [
        {"attrition": "yes", "department": "field sales", "job_level": 10},
        {"department": "R.&`D`", "monthly_income": 15000},
        {"monthly_income": -400000},
    ],
    "attendance": [
        {"employee_id": -1, "sheet": "in", "d_2016_01_04": "2016-01-04 09:00:00"},
        {"employee_id": -1, "sheet": "out", "d_2016_01_04": "2016-01-04 09:00:18"},
        {"employee_id": -2, "sheet": "in", "d_2016_01_04": "2016-10-16 00:30:54"},
        {"employee_id": -2, "sheet": "out", "d_2016_01_04": "2016-10-15 23:30:00"},
        {"employee_id": -3, "sheet": "in", "d_2016_01_04": "2016-01-04T09:00:00"},
        {"employee_id": -3, "sheet": "out", "d_2016_01_05": "2016-02-30 09:00:00"},
        {"employee_id": -4, "sheet": "in", "d_2016_01_01": "2016-01-01 09:00:00"},
        {"employee_id": -5, "sheet": "IN"},
    ],
    "cars": [
        *(
            {"car_name": name}
            for name in ("", " - ", " -WR-x", "wrx", "ab", "é", "TORVÉLLA gt")
        ),
        *(
            {"car_name": "averyveryverylongmake" + suffix}
            for suffix in ("", "s", "ness", "nesses")
        ),
        {
            "fueltype": "Gas",
            "carbody": "Sedan",
            "symboling": -3,
            "enginelocation": "mid",
        },
    ],
    "digit_images": [
        {"label": 10},
        {"label": None, "pixels": None},
        *(
            {"pixels": pixels}
            for pixels in ([], [0] * 785, [0] * 784 + [None], [None] + [0] * 783)
        ),
        *({"pixels": [intensity] + [0] * 783} for intensity in (-1, 256)),
    ],
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables in random row order, injecting edge-case rows, nulls and duplicates."""
    rng = random.Random(7)
    for name in TABLE_NAMES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        id_column, *other_columns = table.column_names
        rows = table.to_pylist()
        id_type = str if table[id_column].type == pa.string() else int
        edge_case_rows = [
            rows[0] | {id_column: id_type(10**9 + index)} | overrides
            for index, overrides in enumerate(EDGE_CASE_ROWS.get(name, ()))
        ]
        nullable_columns = [
            column for column in other_columns if column not in NON_NULL_COLUMNS
        ]
        for row in rows:
            # Seed by row ID so that duplicate rows stay identical after null injection.
            row_rng = random.Random(f"{name} {row[id_column]}")
            if name not in ("nation", "region") and row_rng.random() < 0.1:
                row[row_rng.choice(nullable_columns)] = None
        rows += edge_case_rows
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 30) + [rows[1]] * 20
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir


def write_empty_copy(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables' schemas without their rows."""
    for name in TABLE_NAMES:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet")[:0],
            target_dir / f"{name}.parquet",
        )
    return target_dir
