from keyflux.__main__ import JOBS, LIVE, main, start_live
from tests.helpers import keyed_log


def test_list_names_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out.split("\n")
    assert set(JOBS) <= set(out) and {f"live {j}" for j in LIVE} <= set(out)


def test_live_job_runs_to_the_end_of_its_input(spark, scratch):
    keyed_log(spark, [(1, None, "Blue"), (2, None, "blue")]).write.parquet(f"{scratch}/in")
    queries = start_live(spark, "colour_counter", f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp",
                         {"availableNow": True})
    for q in queries:
        q.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out/counts_topic").collect()
    assert [(r.key, bytes(r.value)) for r in rows] == [("blue", (2).to_bytes(8, "big"))]


def test_live_parse_job_with_bounded_batches(spark, scratch):
    for start, values in [(1, ["u:red", "u:"]), (3, ["v:blue", None])]:
        keyed_log(spark, [(start + i, None, v) for i, v in enumerate(values)]).write.mode("append").parquet(
            f"{scratch}/in")
    queries = start_live(spark, "choice_parse", f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp",
                         {"availableNow": True}, max_files=1)
    for q in queries:
        q.awaitTermination()
    assert queries[0].lastProgress is not None and len(queries[0].recentProgress) >= 2
    staged = spark.read.parquet(f"{scratch}/out/staging").select("seq", "user", "colour").collect()
    assert sorted(tuple(r) for r in staged) == [(1, "u", "red"), (3, "v", "blue")]
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == [2, 4]
