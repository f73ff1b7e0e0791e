"""Merging products with misspelt names, against a comparison of all pairs of a small catalog."""

import random

from vitrine.operators.groups import linked_groups
from vitrine.plans.similar_products import merge_products, similar_product_map, unknown_products


def one_typing_error(a, b):
    if len(a) < 5 or len(b) < 5 or any(c.isdigit() for c in a + b):
        return False
    edits = {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in b} | {a[:i] + a[i + 1:] for i in range(len(a))} | \
            {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in b} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in edits


def similar(a, b):
    a, b = (a or "").lower().split(), (b or "").lower().split()
    if len(a) != len(b) or not a:
        return False
    for word in list(a):
        if word in b:
            a.remove(word)
            b.remove(word)
    return not a or (len(a) == 1 and one_typing_error(a[0], b[0]))


def test_misspelt_names_merge_and_others_do_not(spark):
    rng = random.Random(11)
    words = ["молоко", "сметана", "вода", "сыр", "bread", "breads", "1000г", "1001г", "кефир", "butter"]
    names = [None, "", "  ", "молоко", "МОЛОКО 1000г", "молоок 1000г", "молоко 1001г"]
    for _ in range(140):  # made-up names, most with a typing error somewhere
        name = rng.sample(words, rng.randrange(1, 4))
        k = rng.randrange(len(name))
        i, w = rng.randrange(len(name[k])), name[k]
        name[k] = rng.choice([w, w[:i] + w[i + 1:], w[:i] + "x" + w[i:], w[:i] + "у" + w[i + 1:], w[:i] + w[i:i + 2][::-1] + w[i + 2:]])
        names.append(rng.choice([" ", "  ", "\t"]).join(name))
    group = list(range(len(names)))
    for i in range(len(names)):
        for j in range(i):
            if similar(names[i], names[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    catalog = spark.createDataFrame(list(enumerate(names)), "product_id bigint, name string")
    found = {r.product_id: r.kept_id for r in similar_product_map(catalog).collect()}
    assert found == {i: g for i, g in enumerate(group) if i != g} and len(found) > 20


def test_long_chains_form_one_group(spark):
    links = [(i, i + 1) for i in range(300)] + [(500, 501), (502, 501), (7, 7)]
    groups = linked_groups(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.id: r.group for r in groups.collect()} == {i: 0 for i in range(301)} | {500: 500, 501: 500, 502: 500}


def test_written_tables_keep_all_rows(spark, small_dir, tmp_path):
    merged = {r.product_id for r in merge_products(spark, small_dir, str(tmp_path)).collect()}
    for table in ("order_lines", "price_updates", "line_sellers"):
        written, rows = spark.read.parquet(f"{tmp_path}/{table}"), spark.read.parquet(f"{small_dir}/{table}.parquet")
        assert written.count() == rows.count()
        assert not merged & {r[0] for r in written.select("product_id").distinct().collect()}
    known = {r[0] for r in spark.read.parquet(f"{small_dir}/product_catalog.parquet").select("product_id").collect()}
    assert not known & {r.product_id for r in unknown_products(spark, small_dir, str(tmp_path)).collect()}
