"""Poll the weather service: build the requests and store the raw responses.

Each poll runs one cycle and writes its responses to a data directory; a scheduler repeats it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
)

from galeworks.functions.times import HOUR, MINUTE
from galeworks.ingest.stations import (
    HAS_STATION,
    POINT_COLUMNS,
    STATION_MAP,
    save_station_map,
    require_cities_with_station,
    get_station_list_urls,
)
from galeworks.sources.batches import BatchFolder
from galeworks.sources.datasets import DATASETS, dataset_path, read_dataset
from galeworks.sources.service import ServiceConfig, fetch_responses
from galeworks.sources.tables import ParquetTable

# Default polling intervals, in seconds.
OBSERVATION_POLL_INTERVAL = 362 * MINUTE
ALERT_POLL_INTERVAL = HOUR


def _build_requests(
    cities: DataFrame, endpoint: str, request_keys: list[str], url: Column
) -> DataFrame:
    """Build one request per group of cities with the same ``request_keys``."""
    grouped = cities.groupBy(*request_keys).agg(
        F.min("city_key").alias("first_city_key"), count("*").alias("city_count")
    )
    return grouped.withColumns({"endpoint": lit(endpoint), "url": url})


def _build_url(base_url: str, path_template: str, *columns: str) -> Column:
    return concat(lit(base_url.rstrip("/")), format_string(path_template, *columns))


def build_point_requests(locations: DataFrame, base_url: str) -> DataFrame:
    """Build one request per distinct point to look up its station list URL."""
    return _build_requests(
        locations,
        "point",
        POINT_COLUMNS,
        _build_url(base_url, "/points/%s,%s", *POINT_COLUMNS),
    )


def build_alert_requests(locations: DataFrame, base_url: str) -> DataFrame:
    """Build one active-alerts request per distinct point."""
    url = _build_url(base_url, "/alerts/active?point=%s,%s", *POINT_COLUMNS)
    return _build_requests(locations, "alerts", POINT_COLUMNS, url)


def build_observation_requests(station_map: DataFrame, base_url: str) -> DataFrame:
    """Build one latest-observation request per station mapped to a city."""
    url = _build_url(base_url, "/stations/%s/observations/latest", "station_id")
    return _build_requests(
        station_map.filter(HAS_STATION), "observation", ["station_id"], url
    )


def build_cycle_requests(
    locations: DataFrame, station_map: DataFrame, base_url: str
) -> DataFrame:
    """Build all alert and observation requests for one polling cycle."""
    requests = build_alert_requests(locations, base_url).unionByName(
        build_observation_requests(station_map, base_url), allowMissingColumns=True
    )
    return requests.select(
        "endpoint", "first_city_key", *POINT_COLUMNS, "station_id", "city_count", "url"
    )


def fetch_and_store(
    requests: DataFrame, service: ServiceConfig, data_dir: str, dataset: str
) -> DataFrame:
    """Send ``requests``, append the responses to a dataset and return the stored rows."""
    path = dataset_path(data_dir, dataset)
    folder = BatchFolder(
        requests.sparkSession, path, DATASETS[dataset], counter="response_id"
    )
    responses = fetch_responses(requests, service)
    responses_with_id = responses.withColumn(
        "response_id", monotonically_increasing_id()
    )
    batch_label = uuid.uuid4().hex
    folder.append(responses_with_id.to(folder.schema), batch_label)
    return folder.read(batch_label)


def discover_stations(
    locations: DataFrame, service: ServiceConfig, data_dir: str
) -> None:
    """Fetch and store point and station list responses, then save the resulting station map."""
    spark = locations.sparkSession
    requests = build_point_requests(locations, service.base_url)
    point_responses = fetch_and_store(requests, service, data_dir, "station_responses")
    list_requests = get_station_list_urls(point_responses).selectExpr(
        "'stations' AS endpoint", "stations_url AS url"
    )
    fetch_and_store(
        list_requests.filter("url <> ''").distinct(),
        service,
        data_dir,
        "station_responses",
    )
    stored_responses = read_dataset(spark, data_dir, "station_responses")
    save_station_map(
        locations, stored_responses, ParquetTable(spark, data_dir, STATION_MAP)
    )


def poll_observations(
    locations: DataFrame, service: ServiceConfig, data_dir: str
) -> None:
    """Fetch and store the latest observation for every station in the saved station map.

    Runs station discovery first if the map has no stations.
    """
    station_map = ParquetTable(locations.sparkSession, data_dir, STATION_MAP)
    if station_map.read().filter(HAS_STATION).isEmpty():
        discover_stations(locations, service, data_dir)
    requests = build_observation_requests(
        require_cities_with_station(station_map.read()), service.base_url
    )
    fetch_and_store(requests, service, data_dir, "station_responses")


def poll_alerts(locations: DataFrame, service: ServiceConfig, data_dir: str) -> None:
    """Fetch and store the active alerts for every monitored point."""
    fetch_and_store(
        build_alert_requests(locations, service.base_url),
        service,
        data_dir,
        "alert_responses",
    )
