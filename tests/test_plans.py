"""Whole plans: the yearly refresh, clusters on real data, the written warehouse."""

import os
from collections import Counter


from deedstar import jobs
from deedstar.plans.star import build_star
from deedstar.plans.warehouse import star_build
from deedstar.session import read_table

VERSION_COLUMNS = ["sale_id", "property_id", "valid_from", "valid_to", "is_current", "date_key", "sale_price",
                   "is_valid_market_sale"]


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_clusters_on_staged_sales(spark, small):
    staged = jobs.corrected_star(spark, small).staged.select("property_id", "property_address").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in staged:
        find(("p", r.property_id))
        if r.property_address:
            parent[find(("p", r.property_id))] = find(("a", r.property_address))
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    got = {r.property_id: r for r in jobs.address_building_clusters(spark, small).collect()}
    for nodes in members.values():
        parcels = sorted(n[1] for n in nodes if n[0] == "p")
        addresses = [n for n in nodes if n[0] == "a"]
        for p in parcels:
            assert (got[p].cluster_id, got[p].cluster_parcels, got[p].cluster_addresses) == (
                parcels[0], len(parcels), len(addresses))


def test_warehouse_counts_and_publish(spark, small):
    counts = {r.table_name: r.row_count for r in jobs.star_build(spark, small).collect()}
    star = build_star(read_table(spark, small, "sale_rows"), read_table(spark, small, "address_results"))
    assert counts == {
        "stg_sales": star.staged.count(),
        "dim_property": star.dim_property.count(),
        "dim_date": 10959,
        "fct_property_sales": star.fact.count(),
    }
    published = {r.table_name: r.row_count for r in jobs.mart_publish(spark, small).collect()}
    assert published == {k: v for k, v in counts.items() if k != "stg_sales"}
    rerun = {r.table_name: r.row_count for r in jobs.star_build(spark, small).collect()}
    assert rerun == counts
