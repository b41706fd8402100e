"""Similar accounts against a comparison of all pairs of rows."""

import pytest

from quarry.plans import accounts
from tests.builders import table


def _near(a, b):
    """Whether one inserted, deleted or replaced character at most turns one text into the other."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k:] == b[k + 1 :] or (len(a) == len(b) and a[k + 1 :] == b[k + 1 :])


def _all_pairs(rows):
    def text(value):
        return (value or "").strip().lower()

    kept = {(r["customer_id"], f"{text(r['first_name'])} {text(r['last_name'])}", text(r["city"])) for r in rows
            if text(r["first_name"]) and text(r["last_name"]) and text(r["city"])}
    mail = {}
    for r in rows:
        mail.setdefault(r["customer_id"], set()).update({text(r["email"])} - {""})
    return {(a, b) for a, name, city in kept for b, other, place in kept
            if a < b and _near(name, other) and _near(city, place) and not mail[a] & mail[b]}


def test_made_up_accounts(spark):
    people = [(1, "Ann", "Lee", "Oslo", "a@x.test"), (2, " ann", "LEE ", "oslo", "b@x.test"), (3, "Anne", "Lee", "Osla", None),
              (4, "Ann", "Lee", "Oslo", "A@x.test "), (5, "Ann", None, "Oslo", None), (6, "Anna", "Lea", "Oslo", None),
              (7, "Zoë", "Ng", "Ås", None), (8, "Zoe", "Ng", "As", None), (8, "Zoe", "Ng", "As", None), (9, "Nan", "Lee", "Oslo", None),
              (10, "An", "nLee", "Oslo", None),
              (11, "Bo", "Ek", "Umea", " "), (12, "Bo", "Ek", "Umea", "")]
    rows = [dict(zip(("customer_id", "first_name", "last_name", "city", "email"), p, strict=True)) for p in people]
    found = [tuple(r) for r in accounts.similar_accounts(table(spark, "ec_customers", rows)).collect()]
    assert sorted(found) == sorted(_all_pairs(rows)) == [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (7, 8), (11, 12)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_all_pairs_are_found(spark, data_root, tables):
    found = [tuple(r) for r in accounts.run_similar_accounts(spark, f"{data_root}/{tables}").collect()]
    rows = spark.read.parquet(f"{data_root}/{tables}/ec_customers.parquet").collect()
    assert len(found) == len(set(found)) and set(found) == _all_pairs(rows)


def test_many_accounts_of_one_name_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(accounts, "_BLOCK", 4)
    # Made up: guests, some of whom also gave another city or share an address.
    rows = [{"customer_id": k % 30, "first_name": "Guest", "last_name": "Checkout" if k % 7 else "Checkouts",
             "city": "Oslo" if k % 5 else "Osla", "email": f"{k % 11}@x.test"} for k in range(45)]
    customers = table(spark, "ec_customers", rows)
    found = accounts.similar_accounts(customers)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_all_pairs(rows))


def test_no_table_of_forms_goes_through_the_driver(spark):
    texts = spark.sql("select * from values ('Ann Lee'), ('Anne Lee') as t(text)")
    assert "Broadcast" not in accounts._near(texts)._jdf.queryExecution().sparkPlan().toString()
