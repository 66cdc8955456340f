r"""Run one job from the command line.

    python -m vigil list
    python -m vigil top_countries /data/tables --show 10
    python -m vigil predict_feed_probabilities /data/tables --write /data/out/feed_scores
    python -m vigil train_attack_classifier /data/tables --bundle /data/models/current
    python -m vigil score_request_table /data/tables --bundle /data/models/current
    python -m vigil serve /data/served --bundle /data/models/current --requests /data/in/requests \
        --incidents /data/in/feed --every "1 minute"

``serve`` scores requests and keeps the summaries current as files arrive;
without ``--every`` it handles what has arrived and stops.

With ``spark-submit`` the cluster's master and settings apply; run
directly, the job uses a local session.
"""

from __future__ import annotations

import argparse
import inspect

from vigil.plans import cleaning, features, modeling, names, profiles, quality, retraining, scoring

MODULES = (cleaning, features, modeling, names, profiles, quality, retraining, scoring)


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def serve(spark, args) -> None:
    """Run the continuous jobs over the arrival folders."""
    from vigil.sources.bundle import load_bundle
    from vigil.streaming.jobs import start_serving
    from vigil.streaming.sources import feed_stream, request_stream

    queries = start_serving(request_stream(spark, args.requests), lambda: feed_stream(spark, args.incidents),
                            load_bundle(spark, args.bundle), args.folder, args.every is None, args.every)
    for query in queries.values():
        query.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vigil", description="Run a vigil job over a tables folder.")
    parser.add_argument("job", help="job name, 'serve' or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet; for 'serve', the output folder")
    parser.add_argument("--bundle", help="folder of a trained model: training saves there, scoring uses it")
    parser.add_argument("--requests", help="for 'serve': folder where request files arrive")
    parser.add_argument("--incidents", help="for 'serve': folder where incident files arrive")
    parser.add_argument("--every", help="for 'serve': run until stopped, with a batch this often")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", help="write the result as Parquet to this new folder instead of printing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0] if registry[name].__doc__ else ''}")
        return
    from vigil.session import build_session

    if args.job == "serve":
        if not (args.folder and args.bundle and args.requests and args.incidents):
            parser.error("serve needs an output folder, --bundle, --requests and --incidents")
        serve(build_session(app_name="vigil-serve"), args)
        return
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    options = {"bundle_path": args.bundle} if args.bundle else {}
    if options.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --bundle")
    spark = build_session(app_name=f"vigil-{args.job}")
    result = registry[args.job](spark, args.folder, **options)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
