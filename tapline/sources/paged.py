"""APIs that give the records of many feeds page by page, read as a stream.

The stream's offset is the number of pages read of each feed. Spark keeps it in the query's checkpoint, so a later run asks
only for the pages that were added since, and a run that broke off goes on with those it hadn't stored. Pages are
requested by the tasks, the list of feeds by Spark's driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tapline.sources.http import Transport, answer_of, urllib_transport

PAGES = "feed string, page int, body string"
PAGES_PER_TASK = 50


@dataclass
class Pages(InputPartition):
    """Pages of a feed from first on, up to but without last."""

    feed: str
    first: int
    last: int


class PageReader(DataSourceStreamReader):
    """Reads a source's pages; transport makes the calls."""

    def __init__(self, source: dict, transport: Transport):
        self.source, self.transport = source, transport

    def _field(self, url: str, name: str) -> tuple[object, str]:
        """A field of an answer, and the whole answer; without them the run fails."""
        status, body = answer_of(url, self.transport)
        if status != 200 or body is None:
            raise RuntimeError(f"no answer from {url}: status {status}")
        answer = json.loads(body)
        if name not in answer:
            raise RuntimeError(f"the answer from {url} lacks {name}")
        return answer[name], body

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self._field(self.source["feeds_url"], self.source["feeds_field"])[0]

    def partitions(self, start: dict, end: dict) -> list[Pages]:
        return [
            Pages(feed, first, min(first + PAGES_PER_TASK, last)) for feed, last in sorted(end.items())
            for first in range(start.get(feed, 0), last, PAGES_PER_TASK)]

    def read(self, partition: Pages) -> Iterator[tuple[str, int, str]]:
        for page in range(partition.first, partition.last):
            url = self.source["page_url"].format(feed=quote_plus(partition.feed), page=page)
            yield partition.feed, page, self._field(url, self.source["data_field"])[1]


def read_new_pages(spark: SparkSession, source: dict, store: str) -> DataFrame:
    """Add the pages that the API has got since the last run to the table under store; return all pages (feed, page, body).

    source has feeds_url, whose answers hold the number of pages of each feed in the field feeds_field, and page_url,
    with the places {feed} and {page}, whose answers hold records in data_field. request has options for all calls, such as
    headers, and perhaps a transport (see tapline.sources.http). An answer without its field fails the run.
    """
    request = dict(source.get("request", {}))
    transport = partial(request.pop("transport", urllib_transport), **request)

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return PAGES

        def streamReader(self, schema) -> PageReader:
            return PageReader(source, transport)

    spark.dataSource.register(PagedApi)
    pages = spark.readStream.format("paged_api").load()
    pages.writeStream.format("parquet").option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start(
        f"{store}/pages").awaitTermination()
    return spark.read.schema(PAGES).parquet(f"{store}/pages")
