"""Key terms of reviews on hand-written texts, and recoding by a dictionary table."""

from __future__ import annotations

import math

from sluice import catalog
from sluice.functions.lists import recode_list
from sluice.plans.dictionary import ENTRY, changed_dictionary, recode_after_dictionary_change, recode_by_table
from sluice.plans.reviews import key_terms
from tests.conftest import data_root


def test_key_terms_with_accents_nulls_and_ties(spark):
    # made-up reviews
    reviews = [(1, "Café cafe CAFÉ, game!"), (1, "b2b game"), (2, "game zoo ant"), (2, None), (3, None), (4, "12 ?"), (2, "game zoo ant")]
    found = {(r["appid"], r["rank"]): (r["word"], r["occurrences"], round(r["score"], 9))
             for r in key_terms(spark.createDataFrame(reviews, "appid bigint, text string"), top=3).collect()}
    two = round(2 * math.log(2), 9)
    assert found == {(1, 1): ("b", 2, two), (1, 2): ("café", 2, two), (1, 3): ("cafe", 1, round(math.log(2), 9)),
                     (2, 1): ("ant", 2, two), (2, 2): ("zoo", 2, two), (2, 3): ("game", 2, 0.0)}


def test_words_of_reviews_are_found_and_shuffled_once(spark):
    reviews = spark.createDataFrame([(k % 5, f"made up w{'x' * k} made") for k in range(20)], "appid bigint, text string")  # made-up reviews
    terms = key_terms(reviews)
    assert len(terms.collect()) == 30
    plan = terms._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Generate explode") == 1


def test_recoding_by_a_table_equals_the_expression(spark):
    lists = ["English, French", "Simplified Chinese, Traditional Chinese", "english", "English,,French", ",English", "English,,", "English, ", ",,", "", None,
             "English, French"]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(lists)], "k int, languages string")
    entries = spark.createDataFrame(list(catalog.LANGUAGE_CODES.items()), ENTRY)
    found = recode_by_table(rows, "languages", entries, "codes").withColumn("expected", recode_list("languages", catalog.LANGUAGE_CODES)).collect()
    assert len(found) == len(lists) and all(r["codes"] == r["expected"] for r in found)
    other = changed_dictionary(entries, spark.createDataFrame([("French", "FX"), ("New", "NW")], ENTRY))
    codes = {r["k"]: r["codes"] for r in recode_by_table(rows, "languages", other, "codes").collect()}
    assert (other.count(), codes[0], codes[3], codes[2]) == (53, "EN,FX", "EN,,FX", "english")


def test_the_stored_codes_follow_and_no_change_reports_nothing(spark, scratch):
    folder = str(data_root() / "sf0.001")
    reported = recode_after_dictionary_change(spark, folder, table="dictionary_test.codes", root=f"{scratch}/d")
    stored = spark.table("dictionary_test.codes")
    assert stored.join(reported, ["appid", "run_date"]).where("codes = new_codes").count() == reported.count() > 0
    untouched = stored.join(reported, ["appid", "run_date"], "left_anti")
    assert untouched.where(~untouched.codes.eqNullSafe(recode_list("languages", catalog.LANGUAGE_CODES))).count() == 0
    assert recode_after_dictionary_change(spark, folder, changes=[]).count() == 0
