"""The command-line writers produce their files, readable with the declared formats."""

from __future__ import annotations

import glob

from trendlines.__main__ import all_jobs
from trendlines.plans import published
from trendlines.sources.csvfiles import read_ranking_csv


def test_every_job_is_offered(spark):
    jobs = all_jobs()
    assert {"trending_hashtags", "community_graph", "stream_total_rankings"} <= set(jobs)
    assert jobs["trending_hashtags"] is published.trending_hashtags


def test_trending_csv_and_report_outputs(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    published.trending_hashtags(spark, tables, f"{scratch}/trend")
    ranked = spark.read.parquet(f"{scratch}/trend/rankings")
    for minutes, name in ((5, "hashtags.csv"), (10, "hashtags-10.csv"), (20, "hashtags-20.csv")):
        back = read_ranking_csv(spark, f"{scratch}/trend/csv/{name}")
        assert back.count() == ranked.where(f"window_minutes = {minutes}").count()
    published.most_active_users(spark, tables, f"{scratch}/users")
    text = "".join(open(f, encoding="utf-8").read()
                   for f in sorted(glob.glob(f"{scratch}/users/report/part-*")))
    windows = spark.read.parquet(f"{scratch}/users/rankings").select("window_end").distinct().count()
    assert text.count("----------- Rankings: ") == windows
    assert text.endswith("\n\n")


def test_entity_and_graph_tables(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    published.land_post_entities(spark, tables, f"{scratch}/ent")
    kinds = {r["kind"] for r in spark.read.parquet(f"{scratch}/ent/entities").select("kind")
             .distinct().collect()}
    assert kinds == {"author", "hashtag", "mention", "link"}
    published.community_graph(spark, tables, f"{scratch}/graph")
    edges = spark.read.parquet(f"{scratch}/graph/edges")
    vertices = spark.read.parquet(f"{scratch}/graph/vertices")
    ends = edges.selectExpr("src AS id").union(edges.selectExpr("dst AS id")).distinct()
    assert vertices.count() == ends.count()
