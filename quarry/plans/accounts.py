"""Customer accounts that are likely the same person's: nearly the same name and city, but other email addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.sales_analytics import email_key
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

# About so many accounts of one name and city are compared with as many others at once.
_BLOCK = 2000


def _plain(text: str) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _shortened(text: str) -> Column:
    """The text itself and every text that lacks one of its characters."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.concat(F.array(F.col(text)), F.transform(
        places, lambda k: F.concat(F.substring(text, 1, k - 1), F.substring(F.col(text), k + 1, F.length(text))))))


def _near(texts: DataFrame) -> DataFrame:
    """(text, near) for all distinct texts that are equal or one inserted, deleted or replaced character apart.

    Such texts have a form in common once one character may be dropped, so only texts that share a form are compared.
    """
    texts = texts.toDF("text").distinct()
    forms = texts.select("text", F.explode(_shortened("text")).alias("form"))
    # Spark expects no more rows after explode than before it, and would send all forms through its driver.
    met = forms.hint("merge").join(forms.withColumnRenamed("text", "near"), "form").where(
        "text < near and levenshtein(text, near, 1) >= 0").select("text", "near").distinct()
    return met.union(met.select("near", "text")).union(texts.select("text", "text"))


def similar_accounts(customers: DataFrame) -> DataFrame:
    """Pairs of customer ids whose name and city differ by one character each at most and that share no email address.

    Case and white space around names don't matter. Near names and near cities are found among the distinct ones, and
    only accounts for which both are near are compared: a common name alone brings no two accounts together. Accounts
    that share a name and city are compared in blocks, since there may be very many of them, such as guests.
    Accounts without a first name, last name or city match nothing; a missing or blank address is shared with
    nobody.
    """
    parts = customers.select("customer_id", _plain("first_name").alias("first"), _plain("last_name").alias("last"),
                             _plain("city").alias("city"))
    named = parts.where("first <> '' and last <> '' and city <> ''").select(
        "customer_id", F.concat_ws(" ", "first", "last").alias("name"), "city").distinct()
    checkpoint_root(customers.sparkSession)
    entries = named.groupBy("name", "city").agg(F.count("*").alias("size")).select(
        F.monotonically_increasing_id().alias("entry"), "name", "city", "size",
        F.ceil(F.col("size") / _BLOCK).cast("int").alias("blocks")).checkpoint()

    names, cities = _near(entries.select("name")), _near(entries.select("city"))
    others = entries.select(F.col("entry").alias("other"), F.col("name").alias("other_name"),
                            F.col("city").alias("other_city"), F.col("blocks").alias("other_blocks"))
    alike = entries.join(names.toDF("name", "other_name"), "name").join(cities.toDF("city", "other_city"), "city").join(
        others, ["other_name", "other_city"]).where("entry <> other or size > 1")
    met = alike.select(F.col("entry").alias("one"), "other", "other_blocks", F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("one_block")).select("one", "other", "one_block", F.explode(
            F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("other_block"))

    address = email_key("email")
    addresses = customers.groupBy("customer_id").agg(F.collect_set(F.when(address != "", address)).alias("addresses"))
    own = named.join(entries, ["name", "city"]).groupBy("customer_id").agg(
        F.collect_list(F.struct("entry", "name", "city", "blocks")).alias("own"))
    held = own.join(addresses, "customer_id").withColumn("at", F.explode("own")).select(
        "customer_id", "addresses", "own", F.col("at.entry").alias("entry"),
        F.expr("cast(pmod(xxhash64(customer_id), at.blocks) as int)").alias("block"))

    def side(which: str) -> DataFrame:
        return met.join(held.withColumnsRenamed({"entry": which, "block": f"{which}_block"}), [which, f"{which}_block"])

    pairs = side("one").alias("x").hint("merge").join(side("other").alias("y"), list(met.columns)).where(
        "x.customer_id < y.customer_id and not arrays_overlap(x.addresses, y.addresses)")
    # Customers with several names or cities may meet more than once; the first time counts.
    before = F.expr("""size(x.own) + size(y.own) > 2 and exists(x.own, a -> exists(y.own, b ->
        struct(a.entry, b.entry) < struct(one, other)
        and levenshtein(a.name, b.name) <= 1 and levenshtein(a.city, b.city) <= 1))""")
    return pairs.where(~before).select(F.col("x.customer_id").alias("customer_a"), F.col("y.customer_id").alias("customer_b"))


def run_similar_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return similar_accounts(read_table(spark, tables, "ec_customers"))
