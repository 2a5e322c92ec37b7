"""Generate a small synthetic loan portfolio covering the edge cases found in source data.

Default is correlated with external scores and late payments. History tables are skewed: one customer has a third
of the rows. The data includes nulls, NaN, infinities, sentinel values, duplicate rows, orphaned customer IDs and
edge-case strings.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import MISSING_DATE_SENTINEL, SCHEMAS

LABELLED, NEW = 1503, 240

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
EDGE_CASE_STRINGS = [
    "O'Neil \\ ${user}",
    ' "a, b" ',
    "Zoë",
    "\U0001f600",
    "～",
    "",
    "Missing",
    "Other rare",
    "XNA",
]
CATEGORIES = {
    "name_contract_type": ["Cash loans", "Credit line"],
    "code_gender": ["F", "M", "XNA"],
    "name_income_type": ["Pensioner", "Working", *EDGE_CASE_STRINGS[:3]],
    "name_family_status": ["Married", "Single", "Unknown"],
    "occupation_type": [
        "Bakers",
        "bakers",
        "Bakers ",
        "Clerks",
        "Unknown",
        *EDGE_CASE_STRINGS,
    ],
    "organization_type": [
        *EDGE_CASE_STRINGS,
        *(f"Firm {number}" for number in range(25)),
    ],
    "credit_active": ["Closed", "Active", "Bad debt", "active "],
    "status": ["0", "C", "X", "1", "2", "5", "3", "4", "1 ", "9", ""],
    "name_contract_status": [
        "Active",
        "Approved",
        "Refused",
        "Completed",
        "Canceled",
        "Demand",
        "Unused offer",
    ],
}


def _generate_column(rng, name, dtype, size):
    if dtype == "string":
        values = CATEGORIES.get(name, ["Y", "N"])
        weights = 1 / np.arange(1, len(values) + 1)
        return rng.choice(values, size, p=weights / weights.sum()).astype(object)
    if name.startswith(("flag_", "reg_", "live_")):
        return (rng.random(size) < (0 if name.endswith("0") else 0.2)).astype(int)
    if name.startswith("days_"):
        return np.where(
            rng.random(size) < 0.1, MISSING_DATE_SENTINEL, rng.integers(-3000, 60, size)
        )
    if name == "months_balance":
        return rng.integers(-12, 1, size)
    if (
        name.startswith(("sk_dpd", "cnt_"))
        or name.endswith("overdue")
        or dtype == "int"
    ):
        return np.where(rng.random(size) < 0.9, 0, rng.integers(-1, 5, size))
    if name.startswith("amt_"):
        return rng.integers(-1, 40, size) * 250.0
    return rng.random(size).round(3)


def _generate_table(rng, name, size, filled=(), **overrides):
    columns = {}
    for column, dtype in SCHEMAS[name].items():
        values = np.array(
            overrides[column]
            if column in overrides
            else _generate_column(rng, column, dtype, size)
        )
        if dtype == "double":
            values = np.where(
                rng.random(size) < 0.01,
                rng.choice([np.nan, np.inf, -np.inf], size),
                values,
            )
        null_rate = (
            0 if column in filled else 0.65 if column.endswith("_medi") else 0.03
        )
        columns[column] = pa.array(values, mask=rng.random(size) < null_rate).cast(
            ARROW_TYPES[dtype]
        )
    return pa.table(columns)


def _with_duplicates(table):
    return pa.concat_tables([table, table.slice(0, 40)])


def _generate_applications(rng, ids, risk, target):
    size = len(ids)
    income = rng.integers(0, 60, size) * 2500.0
    credit = income * rng.choice([0, 1, 1.5, 2, 3, 4, 6, 8, 12, 25], size)
    employer = _generate_column(rng, "organization_type", "string", size)
    employer[-15:] = "Founded this year"
    table = _generate_table(
        rng,
        "application_train",
        size,
        filled=("sk_id_curr", "target", "flag_document_10"),
        sk_id_curr=ids,
        target=target,
        amt_income_total=income,
        amt_credit=credit,
        amt_goods_price=credit * rng.choice([0.75, 1, 1.25], size),
        amt_annuity=income * rng.integers(1, 14, size) / 20,
        days_birth=rng.integers(-26000, -7000, size),
        organization_type=employer,
        **{
            f"ext_source_{n}": (
                1 / (1 + np.exp(risk + rng.normal(0, 1.5, size)))
            ).round(3)
            for n in (1, 2, 3)
        },
    )
    return {
        "application_train": table.slice(0, LABELLED),
        "application_test": table.slice(LABELLED).drop(["target"]),
    }


def _generate_histories(rng, ids, risk):
    def sample_customers(size):
        uniform_indices = rng.integers(100, len(ids), size)
        skewed_indices = np.where(rng.random(size) < 1 / 3, 500, uniform_indices)
        return skewed_indices, np.where(rng.random(size) < 0.02, 7, ids[skewed_indices])

    def generate_loan_history(name, size, **overrides):
        customer_ids = overrides.pop("sk_id_curr", sample_customers(size)[1])
        loan_ids = customer_ids * 3 + rng.integers(0, 3, size)
        table = _generate_table(
            rng,
            name,
            size,
            ["sk_id_prev"],
            sk_id_prev=loan_ids,
            sk_id_curr=customer_ids,
            **overrides,
        )
        return _with_duplicates(table)

    customer_indices, customer_ids = sample_customers(12000)
    due_days = rng.integers(-900, 0, 12000)
    delay_days = np.rint(2 * risk[customer_indices] + rng.normal(-3, 4, 12000)).astype(
        int
    )
    amounts = rng.integers(0, 9, 12000) * 128.0
    bureau_ids = np.where(rng.random(6000) < 1 / 3, 11, rng.integers(0, 4100, 6000))
    return {
        "bureau": _generate_table(
            rng,
            "bureau",
            4000,
            ["sk_id_bureau"],
            sk_id_bureau=range(4000),
            sk_id_curr=sample_customers(4000)[1],
        ),
        "bureau_balance": _with_duplicates(
            _generate_table(
                rng, "bureau_balance", 6000, ["sk_id_bureau"], sk_id_bureau=bureau_ids
            )
        ),
        "previous_application": _generate_table(
            rng,
            "previous_application",
            5000,
            ["sk_id_prev"],
            sk_id_prev=range(5000),
            sk_id_curr=sample_customers(5000)[1],
        ),
        "pos_cash_balance": generate_loan_history("pos_cash_balance", 5000),
        "credit_card_balance": generate_loan_history("credit_card_balance", 1500),
        "installments_payments": generate_loan_history(
            "installments_payments",
            12000,
            sk_id_curr=customer_ids,
            days_instalment=due_days,
            days_entry_payment=due_days + delay_days,
            amt_instalment=amounts,
            amt_payment=amounts
            * rng.choice([0, 0.5, 1, 1.25], 12000, p=[0.02, 0.08, 0.8, 0.1]),
        ),
    }


def _generate_model_scores(rng, ids, risk, target):
    size = len(ids)
    split = np.where(
        np.arange(size) < LABELLED,
        rng.choice(["fit", "calibration", "validation"], size),
        "test",
    )

    def simulate_scores(noise_std):
        return 1 / (1 + np.exp(1.8 - risk + rng.normal(0, noise_std, size)))

    models = {
        "sharp": (simulate_scores(0.3).round(5), slice(None)),
        "blunt": (simulate_scores(1.5).round(4), slice(30, None)),
        "coarse": (simulate_scores(0.8).round(1), slice(None)),
        "constant": (np.full(size, 0.25), slice(None)),
        "unbounded": ((3 * simulate_scores(1.0) - 0.5).round(3), slice(None)),
        "backward": ((1 - simulate_scores(1.0)).round(3), slice(None)),
        "one_class": (simulate_scores(1.0).round(3), target == 0),
        "one_row": (simulate_scores(1.0), slice(0, 1)),
    }
    tables = []
    for name, (scores, rows) in models.items():
        count = len(ids[rows])
        overrides = {
            "sk_id_curr": ids[rows],
            "model_id": [name] * count,
            "split_name": split[rows],
            "score": scores[rows],
        }
        table = _generate_table(
            rng,
            "model_scores",
            count,
            ["sk_id_curr", "model_id", "split_name"],
            **overrides,
        )
        tables.append(
            table.set_column(
                3,
                "target",
                pa.array(target[rows], pa.int32(), mask=split[rows] == "test"),
            )
        )
    return pa.concat_tables(tables)


def write_portfolio(folder: Path) -> str:
    rng = np.random.default_rng(7)
    ids = rng.permutation(LABELLED + NEW) + 1000
    risk = rng.normal(0, 1.3, len(ids))
    target = (rng.random(len(ids)) < 1 / (1 + np.exp(1.8 - risk))).astype(int)
    tables = {
        **_generate_applications(rng, ids, risk, target),
        **_generate_histories(rng, ids, risk),
    }
    for name, table in {
        **tables,
        "model_scores": _generate_model_scores(rng, ids, risk, target),
    }.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
