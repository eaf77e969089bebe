"""Command line: replay jobs over landed tables, and long-running live jobs.

    python -m keyflux <job> --data DIR --out DIR [--master local[8]]
    python -m keyflux live <job> --inbox DIR --out DIR --checkpoint DIR [--table-log DIR]
                               [--servers HOST:PORT] [--topic NAME]
                               [--trigger-seconds 5] [--max-files N] [--master local[8]]

Replay jobs write their outputs (counts topic, quarantine, staging, report
text) to ``<out>/<job>``; topics and logs there are appended to.  Live jobs follow the log files landing in ``--inbox``,
publish one update per changed key per trigger interval (5 seconds by
default) to ``<out>/live_<job>``, and resume from ``--checkpoint`` when restarted.
``python -m keyflux --list`` names the jobs.
"""

from __future__ import annotations

import argparse

from keyflux.plans import colour_counts, count_topic, favourite_colours, hero_printer, ingest, roster

JOBS = {
    "colour_counter": colour_counts.run_colour_counter,
    "colour_count_report": colour_counts.run_colour_count_report,
    "favourite_colour_counter": favourite_colours.run_favourite_colour_counter,
    "choice_parse": favourite_colours.run_choice_parse,
    "favourite_count_report": favourite_colours.run_favourite_count_report,
    "favourite_colour_printer": hero_printer.run_favourite_colour_printer,
    "printer_report": hero_printer.run_printer_report,
    "sentence_topic_report": hero_printer.run_sentence_topic_report,
    "choice_payload_export": hero_printer.run_choice_payload_export,
    "count_topic_decode": count_topic.run_count_topic_decode,
    "count_topic_report": count_topic.run_count_topic_report,
    "colour_log_ingest": ingest.run_colour_log_ingest,
    "choice_log_ingest": ingest.run_choice_log_ingest,
    # --data is the roster text file itself for this one
    "hero_roster_load": roster.run_hero_roster_load,
}

LIVE = ["colour_counter", "favourite_colour_counter", "latest_choice", "choice_parse", "hero_table",
        "count_topic_totals", "favourite_colour_printer"]


def start_live(spark, job: str, inbox: str, out: str, checkpoint: str, trigger: dict,
               table_log: str | None = None, max_files: int | None = None,
               servers: str | None = None, topic: str | None = None) -> list:
    """Start one live job; returns its queries.

    It follows the log folder ``inbox``, of which one micro-batch takes up to
    ``max_files`` new files.  With ``servers``, ``inbox`` and ``table_log`` name
    topics instead.  Counts and sentences go to ``topic`` if it is given.
    """
    from keyflux import streaming
    from keyflux.sources import COUNT_TOPIC_SCHEMA, LOG_SCHEMA, stream_log
    from keyflux.sources.kafka import read_topic, topic_writer

    def follow(name, schema=LOG_SCHEMA):
        return read_topic(spark, servers, name, binary=schema is COUNT_TOPIC_SCHEMA) if servers else stream_log(spark, name, schema, max_files)

    def published(folder):
        return topic_writer(servers, topic) if topic else f"{out}/{folder}"

    if topic and not servers:
        raise ValueError("a topic needs the addresses of its servers")
    if job == "colour_counter":
        return list(streaming.start_colour_counter(follow(inbox), published("counts_topic"), f"{out}/quarantine", checkpoint, trigger))
    if job == "favourite_colour_counter":
        return list(streaming.start_favourite_counter(follow(inbox), published("counts_topic"), f"{out}/quarantine", checkpoint,
                                                      trigger, order="arrived" if servers else "seq"))
    if job == "latest_choice":
        return [streaming.start_latest_choice(follow(inbox), f"{out}/table", checkpoint, trigger)]
    if job == "choice_parse":
        return [streaming.start_choice_parse(follow(inbox), f"{out}/staging", f"{out}/quarantine", checkpoint, trigger)]
    if job == "hero_table":
        return [streaming.start_hero_table(follow(inbox), f"{out}/table", checkpoint, trigger)]
    if job == "count_topic_totals":
        return list(streaming.start_count_topic_totals(follow(inbox, COUNT_TOPIC_SCHEMA), f"{out}/table", f"{out}/quarantine",
                                                       checkpoint, trigger))
    if job == "favourite_colour_printer":
        if not table_log:
            raise ValueError("favourite_colour_printer needs --table-log, the hero table's log")
        return [streaming.start_printer(follow(table_log), follow(inbox), published("sentences"), checkpoint, trigger,
                                        misses=f"{out}/misses")]
    raise ValueError(f"unknown live job {job!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyflux", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="*", help="a replay job, or 'live' followed by a live job")
    parser.add_argument("--data", help="folder holding the landed tables (replay)")
    parser.add_argument("--out", help="folder for the job's outputs")
    parser.add_argument("--inbox", help="folder the live job follows")
    parser.add_argument("--checkpoint", help="checkpoint folder of a live job (shared storage)")
    parser.add_argument("--table-log", help="hero table log folder (live enrichment)")
    parser.add_argument("--sharing", nargs="*", default=[], help="logs that share the hero table's sequence (roster load)")
    parser.add_argument("--servers", help="message servers; --inbox and --table-log then name topics (live)")
    parser.add_argument("--topic", help="topic for a live job's counts or sentences")
    parser.add_argument("--trigger-seconds", type=float, default=5.0, help="live commit interval")
    parser.add_argument("--max-files", type=int, default=None, help="new files one live micro-batch takes at most")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS) + [f"live {j}" for j in LIVE]))
        return
    from keyflux.session import build_session
    if args.job[0] == "live":
        if len(args.job) != 2 or args.job[1] not in LIVE:
            parser.error(f"live takes one of: {', '.join(LIVE)}")
        if not (args.inbox and args.out and args.checkpoint):
            parser.error("--inbox, --out and --checkpoint are required")
        spark = build_session(f"keyflux-live-{args.job[1]}", master=args.master)
        trigger = {"processingTime": f"{args.trigger_seconds} seconds"}
        queries = start_live(spark, args.job[1], args.inbox, f"{args.out}/live_{args.job[1]}", args.checkpoint, trigger,
                             args.table_log, args.max_files, args.servers, args.topic)
        spark.streams.awaitAnyTermination()
        for q in queries:
            q.stop()
        return
    if len(args.job) != 1 or args.job[0] not in JOBS:
        parser.error(f"unknown job {' '.join(args.job)!r}; see --list")
    if not (args.data and args.out):
        parser.error("--data and --out are required")
    spark = build_session(f"keyflux-{args.job[0]}", master=args.master)
    try:
        more = {"sharing": args.sharing} if args.job[0] == "hero_roster_load" else {}
        JOBS[args.job[0]](spark, args.data, f"{args.out}/{args.job[0]}", **more)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
