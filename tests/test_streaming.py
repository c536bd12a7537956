"""Streams that are stopped at the worst moment, and rows that come late."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from homesift import DataError
from homesift.session import configured
from homesift.sources.dataset import Dataset
from homesift.sources.tables import read_table
from homesift.streaming import alerts, items, listings, market
from homesift.streaming.feeds import read_folder_stream, replay_table
from tests.builders import TERRITORY, make_advert, make_arrow_table, make_df, update
from tests.compare import assert_matches_definition, assert_same_rows

# Each job's function with its class and the static table that the class takes, if any.
STREAMING_JOBS = {
    listings.stream_clean_listings: (listings.CleanListings, None),
    listings.stream_listing_spells: (listings.ListingSpells, None),
    items.stream_load_items: (items.ItemLoader, "runs"),
    market.stream_quality_monitor: (market.FeedQuality, None),
    market.stream_region_prices: (market.RegionPrices, "territory"),
    market.stream_live_market: (market.LiveMarket, "territory"),
    alerts.stream_price_drops: (alerts.PriceDrops, None),
    alerts.stream_relistings: (alerts.Relistings, None),
}


def run_batch(job, folder, rows):
    """Drop one more file into a feed's folder, and let the job catch up."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(job.source_table, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    query = job.start(
        read_folder_stream(job.spark, str(folder), job.source_schema),
        state_partitions=2,
    )
    query.awaitTermination()
    return query


def run_batch_and_collect(job, folder, rows):
    run_batch(job, folder, rows)
    return job.result().collect()


def test_a_stop_between_writing_a_batch_and_recording_it_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path
):
    def stop_and_resume(function):
        session = spark.newSession()
        output = str(tmp_path / function.__name__)
        kind, static = STREAMING_JOBS[function]

        class Stopping(kind):
            def write(self, batch, tag):
                super().write(batch, tag)
                if tag == "batch-1":
                    raise InterruptedError("power cut")

        tables = [getattr(Dataset(session, awkward_dir), static)] if static else []
        with pytest.raises(StreamingQueryException, match="power cut"):
            Stopping(session, *tables, output).replay(awkward_dir)
        assert_matches_definition(
            function(session, awkward_dir, output=output), function, awkward_dir
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(stop_and_resume, STREAMING_JOBS))


def test_a_newer_failing_scrape_removes_and_an_older_one_does_not_revive(
    spark, tmp_path
):
    job = listings.CleanListings(spark, str(tmp_path / "out"))
    feed = tmp_path / "feed"
    assert (
        len(
            run_batch_and_collect(
                job, feed, [make_advert("a", created="2024-06-01"), make_advert(None)]
            )
        )
        == 2
    )
    assert [
        row.id
        for row in run_batch_and_collect(
            job, feed, [make_advert("a", created="2024-06-01T00:00:00", price="")]
        )
    ] == [None]
    older = [make_advert("a", created="2024-05-31"), make_advert("a", created=None)]
    assert [row.id for row in run_batch_and_collect(job, feed, older)] == [None]


def test_a_late_sighting_unites_two_spells(spark, tmp_path):
    job = listings.ListingSpells(spark, str(tmp_path / "out"))
    feed = tmp_path / "feed"
    first, between, last = (
        make_advert("a", created=day)
        for day in ("2024-01-01", "2024-01-31", "2024-03-01")
    )
    assert len(run_batch_and_collect(job, feed, [first, last])) == 2
    assert_same_rows(
        run_batch_and_collect(job, feed, [between, last]),
        [("a", datetime(2024, 1, 1), datetime(2024, 3, 1), 3)],
    )


def test_a_late_update_corrects_and_then_withdraws_an_alert(spark, tmp_path):
    job = alerts.PriceDrops(spark, str(tmp_path / "out"))
    feed = tmp_path / "feed"

    def alerts_after(*updates):
        return [
            (row.update_id, row.old_price)
            for row in run_batch_and_collect(job, feed, updates)
        ]

    assert alerts_after(
        update(1, "a", day=1), update(2, "a", day=9, price=4_750_000)
    ) == [(2, 5_000_000)]
    assert alerts_after(update(3, "a", day=3, price=5_100_000)) == [(2, 5_100_000)]
    assert alerts_after(update(4, "a", day=5, price=4_999_999)) == []


def test_a_late_upsert_becomes_the_return_of_earlier_deletions(spark, tmp_path):
    job = alerts.Relistings(spark, str(tmp_path / "out"))
    feed = tmp_path / "feed"

    def returns_after(*updates):
        return {
            row.delete_update_id: row.return_update_id
            for row in run_batch_and_collect(job, feed, updates)
        }

    deletions = [
        update(number, "a", day, "delete")
        for number, day in ((1, 0.99), (2, 1), (3, 2))
    ]
    assert returns_after(*deletions, update(4, "a", day=0.99)) == {
        1: None,
        2: None,
        3: None,
    }
    assert returns_after(update(6, "a", day=15), update(5, "a", day=15)) == {
        1: None,
        2: 5,
        3: 5,
    }


def test_very_late_updates_are_set_aside_once(spark, tmp_path):
    job = market.RegionPrices(
        spark, make_df(spark, TERRITORY, "territory"), str(tmp_path / "out")
    )
    periods = run_batch_and_collect(
        job,
        tmp_path / "feed",
        [update(1, "a", day=0, delay=7), update(2, "a", day=0, delay=7.01)] * 2,
    )
    starts = sorted((str(row.period_start), row.n_updates) for row in periods)
    assert starts == [
        ("2024-12-16", 1),
        ("2024-12-23", 1),
        ("2024-12-30", 1),
        ("2025-01-06", 1),
    ]
    assert [
        row.update_id for row in read_table(spark, f"{job.output}/late").collect()
    ] == [2]


def test_live_adverts_are_replaced_once_by_several_repeated_or_late_updates(
    spark, tmp_path
):
    job = market.LiveMarket(
        spark, make_df(spark, TERRITORY, "territory"), str(tmp_path / "out")
    )

    def live_after(*updates):
        with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 1}):
            return {
                row.kraj: (row.n_live, row.mean_ppm)
                for row in run_batch_and_collect(job, tmp_path / "feed", updates)
            }

    region = "JIHOMORAVSKÝ KRAJ"
    unplaced = {None: (1, 100_000)}
    first = [update(1, "a", day=1), update(2, "", day=1, district=None)]
    ignored = [
        update(3, None, day=1),
        update(4, "a", 9, "DELETE"),
        update(5, "b", day=1, offer=None, price=None),
    ]
    assert live_after(*first, *first, *ignored) == {region: (1, 100_000), **unplaced}
    newer = [
        update(number, "a", day, price=number * 500_000)
        for number, day in ((8, 3), (9, 2), (7, 3))
    ]
    assert live_after(*newer) == {region: (1, 80_000), **unplaced}
    assert (
        live_after(*newer, *first)
        == live_after(update(10, "a", 2.5, "delete"))
        == {region: (1, 80_000), **unplaced}
    )
    assert live_after(update(11, "a", 5, "delete")) == live_after() == unplaced
    assert live_after(update(12, "a", day=4), update(13, "", day=4, area=None)) == {}


def test_the_state_of_a_live_advert_is_an_aggregate_that_does_not_grow_with_its_updates(
    spark, tmp_path
):
    job = market.LiveMarket(
        spark, make_df(spark, TERRITORY, "territory"), str(tmp_path / "out")
    )
    sizes = []
    for day, count in enumerate((1, 1, 500)):
        query = run_batch(
            job,
            tmp_path / "feed",
            [update(1_000 * day + number, "a", day) for number in range(count)],
        )
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
        (kept,) = (
            spark.read.format("statestore").load(f"{job.output}/checkpoint").collect()
        )
        sizes.append(len(kept.value.buf))
    assert sizes[1] == sizes[2]


def write_feed(folder, *files):
    """One file per list of update ids, of which only those that are new or different are written."""
    (folder / "listing_updates").mkdir(exist_ok=True)
    for number, update_ids in enumerate(files):
        rows = make_arrow_table(
            "listing_updates",
            [update(update_id, "a", day=0) for update_id in update_ids],
        )
        path = folder / "listing_updates" / f"{number}.parquet"
        if not path.exists() or pq.read_table(path) != rows:
            pq.write_table(rows, path)
    return str(folder)


@pytest.mark.parametrize("n_files", [3, 4])
def test_a_later_run_takes_in_new_and_rewritten_files_and_no_others(
    spark, tmp_path, n_files
):
    def counted(*files):
        return (
            market.stream_quality_monitor(
                spark, write_feed(tmp_path, *files), output=f"{tmp_path}/out"
            )
            .first()
            .n_updates
        )

    files = [[number] for number in range(n_files)]
    assert counted(*files) == n_files
    assert counted([0, 10], *files[1:], [11]) == n_files + 2
    assert sorted(
        row.update_id
        for row in read_table(spark, f"{tmp_path}/out/feed/copy").collect()
    ) == [0, 10, 11]


def test_a_folder_followed_in_place_is_cast_on_the_stream_and_must_not_be_rewritten(
    spark, tmp_path
):
    def follow(*files):
        source = f"{write_feed(tmp_path, *files)}/listing_updates"
        return replay_table(
            spark,
            source,
            {"update_id": "string"},
            str(tmp_path / "staging"),
            in_place=True,
        ).stream

    batches = []
    writer = follow(*[[n] for n in range(6)]).writeStream.foreachBatch(
        lambda batch, _: batches.append(batch.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert len(batches) == 3 and sorted(
        row.update_id for batch in batches for row in batch
    ) == list("012345")
    assert not (tmp_path / "staging" / "copy").exists()
    with pytest.raises(DataError, match="0.parquet has changed"):
        follow([0, 10])


def test_a_small_batch_reads_and_changes_no_more_after_ten_times_the_history(
    spark, tmp_path
):
    def cost(function, history):
        """What one batch of a known and a new advert reads from files, and how many rows of state it writes."""
        session = spark.newSession()
        folder = tmp_path / f"{function.__name__}-{history}"
        kind, static = STREAMING_JOBS[function]
        job = kind(
            session,
            *[make_df(session, TERRITORY, "territory")] * bool(static),
            f"{folder}-out",
        )
        for names, day in ((range(history), 1), ([0, -1], 2)):
            rows = [
                update(
                    day * 10**6 + n,
                    str(n),
                    day,
                    created=f"2024-01-0{day}",
                    price=5_000_000 // day,
                )
                for n in names
            ]
            query = run_batch(job, folder, rows)
        tracker = spark.sparkContext.statusTracker()
        store = spark.sparkContext._jsc.sc().statusStore()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job_id in tracker.getJobIdsForGroup(query.runId)
            for stage in tracker.getJobInfo(job_id).stageIds
        }
        (state,) = query.lastProgress.stateOperators
        return (
            sum(store.lastStageAttempt(stage).inputRecords() for stage in stages),
            state.numRowsUpdated,
        )

    functions = [
        listings.stream_listing_spells,
        market.stream_live_market,
        alerts.stream_price_drops,
        alerts.stream_relistings,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        short, long = (
            list(pool.map(cost, functions, [history] * 4)) for history in (100, 1_000)
        )
    assert short == long and all(0 < rows_read < 10 for rows_read, _ in long)
