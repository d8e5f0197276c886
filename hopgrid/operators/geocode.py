"""Geocoding from stored provider responses: request URLs and coordinates.

No network call happens here and no provider key enters a table: requests
are built as URLs (whoever fetches them appends the key), and coordinates are
read from the stored JSON bodies with ``from_json``.  Errors are values in an
``error`` column, never exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request templates of the two providers; {q} is the encoded address.
GOOGLE_URL = "https://maps.googleapis.com/maps/api/geocode/json?address="
MAPBOX_V3_URL = "http://api.tiles.mapbox.com/v3/"
MAPBOX_V4_URL = "http://api.tiles.mapbox.com/v4/geocode/mapbox.places-v1/"

GOOGLE_SCHEMA = "results array<struct<geometry: struct<location: struct<lat: double, lng: double>>>>"
MAP_ID_SCHEMA = "results array<array<struct<lat: double, lon: double>>>"
API_KEY_SCHEMA = "features array<struct<geometry: struct<coordinates: array<double>>>>"


def address_query(address: Column) -> Column:
    """Words split on white space, each percent-encoded as UTF-8, joined by ``+``.

    Only ``A-Z a-z 0-9 - . _ ~`` stay as they are; ``url_encode`` leaves ``*``
    bare and encodes ``~``, so those two are put right afterwards.  NULL when
    the address has no words.
    """
    words = F.filter(F.split(F.coalesce(address, F.lit("")), r"(?U)\s+"), lambda w: w != "")
    encoded = F.transform(
        words, lambda w: F.replace(F.replace(F.url_encode(w), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
    )
    return F.when(F.size(words) > 0, F.array_join(encoded, "+"))


def geocode_requests(addresses: DataFrame) -> DataFrame:
    """``address_id, address, way, mapbox_type, request_url, error`` for every address."""
    q = address_query(F.col("address"))
    way = F.col("way")
    has_map_id = F.coalesce(F.length("map_id") > 0, F.lit(False))
    mapbox_type = (
        F.when(way != "mapbox", F.lit(None))
        .when(has_map_id, F.lit("map_id"))
        .when(F.col("has_api_key"), F.lit("api_key"))
    )
    url = (
        F.when(way == "google", F.concat(F.lit(GOOGLE_URL), q))
        .when(mapbox_type == "map_id", F.concat(F.lit(MAPBOX_V3_URL), F.col("map_id"), F.lit("/geocode/"), q, F.lit(".json")))
        .when(mapbox_type == "api_key", F.concat(F.lit(MAPBOX_V4_URL), q, F.lit(".json")))
    )
    error = (
        F.when(~way.isin("google", "mapbox"), F.lit("unsupported provider"))
        .when(q.isNull(), F.lit("empty address"))
        .when((way == "mapbox") & mapbox_type.isNull(), F.lit("no mapbox id or key"))
    )
    return addresses.select(
        "address_id", "address", "way",
        F.when(error.isNull(), mapbox_type).cast("string").alias("mapbox_type"),
        F.when(error.isNull(), url).alias("request_url"),
        error.alias("error"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """One stored response per request URL: latest ``fetched_at``, then greatest text."""
    return responses.groupBy("request_url").agg(
        F.max_by(F.struct("way", "mapbox_type", "response"), F.struct("fetched_at", "response")).alias("r")
    ).select("request_url", "r.way", "r.mapbox_type", "r.response")


def read_coordinates(response: Column, way: Column, mapbox_type: Column) -> Column:
    """``struct(lat, lon, error)`` of the first candidate of a stored response."""
    g = F.from_json(response, GOOGLE_SCHEMA)
    m = F.from_json(response, MAP_ID_SCHEMA)
    k = F.from_json(response, API_KEY_SCHEMA)
    g_loc = F.get(g["results"], 0)["geometry"]["location"]
    m_pt = F.get(F.get(m["results"], 0), 0)
    k_xy = F.get(k["features"], 0)["geometry"]["coordinates"]
    lat = (
        F.when(way == "google", g_loc["lat"])
        .when(mapbox_type == "map_id", m_pt["lat"])
        .when(mapbox_type == "api_key", F.get(k_xy, 1))
    )
    lon = (
        F.when(way == "google", g_loc["lng"])
        .when(mapbox_type == "map_id", m_pt["lon"])
        .when(mapbox_type == "api_key", F.get(k_xy, 0))
    )
    # JSON functions ignore text after a value.  Inside a list it shows, unless it closes the list, and then it shows inside an object.
    alone = (F.json_array_length(F.concat(F.lit("["), response, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"value":'), response, F.lit("}")))) == 1)
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is greater than infinity
    readable = F.get_json_object(response, "$").isNotNull() & F.coalesce(alone, F.lit(False))
    error = (
        F.when(~way.isin("google", "mapbox") | way.isNull(), F.lit("unsupported provider"))
        .when((way == "mapbox") & (~mapbox_type.isin("map_id", "api_key") | mapbox_type.isNull()),
              F.lit("unsupported type"))
        .when(~readable | response.isNull(), F.lit("unreadable response"))
        .when(~finite(lat) | ~finite(lon), F.lit("no result"))
    )
    return F.struct(
        F.when(error.isNull(), lat).alias("lat"), F.when(error.isNull(), lon).alias("lon"), error.alias("error")
    )


def geocode_coordinates(responses: DataFrame) -> DataFrame:
    """``request_url, way, mapbox_type, lat, lon, error`` per distinct request URL."""
    latest = latest_responses(responses)
    return latest.select(
        "request_url", "way", "mapbox_type",
        read_coordinates(F.col("response"), F.col("way"), F.col("mapbox_type")).alias("c"),
    ).select("request_url", "way", "mapbox_type", "c.lat", "c.lon", "c.error")


def _attach(requests: DataFrame, responses: DataFrame) -> DataFrame:
    latest = latest_responses(responses).select("request_url", F.col("response"))
    joined = requests.join(latest, "request_url", "left")
    c = read_coordinates(F.col("response"), F.col("way"), F.col("mapbox_type"))
    return joined.withColumn("c", c).withColumn(
        "error",
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("response").isNull(), F.lit("no response"))
        .otherwise(F.col("c.error")),
    ).withColumn("lat", F.when(F.col("error").isNull(), F.col("c.lat"))).withColumn(
        "lon", F.when(F.col("error").isNull(), F.col("c.lon"))
    )


def geocode_addresses(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """``address_id, address, way, request_url, lat, lon, error`` for every address."""
    return _attach(geocode_requests(addresses), responses).select(
        "address_id", "address", "way", "request_url", "lat", "lon", "error"
    )


def brewery_address() -> Column:
    """A brewery's address in one line; NULL where no part is known."""
    return F.nullif(F.concat_ws(" ", "address", "city", "region", "postal_code", "country"), F.lit(""))


def brewery_coordinates(breweries: DataFrame, responses: DataFrame) -> DataFrame:
    """Coordinates of each brewery from the stored Google response for its address."""
    text = brewery_address()
    q = address_query(text)
    requests = breweries.select(
        "url", "brewery_id", text.alias("address_text"),
        F.lit("google").alias("way"), F.lit(None).cast("string").alias("mapbox_type"),
        F.when(q.isNotNull(), F.concat(F.lit(GOOGLE_URL), q)).alias("request_url"),
        F.when(q.isNull(), F.lit("empty address")).alias("error"),
    )
    return _attach(requests, responses).select(
        "url", "brewery_id", "address_text", "request_url", "lat", "lon", "error"
    )


# ------------------------------------------------------- reference SQL (DuckDB)
# The same rules over views named ``addresses`` and ``geocoder_responses``.

GEOCODE_REQUESTS_SQL = r"""
WITH a AS (
  SELECT *, list_filter(regexp_split_to_array(coalesce(address, ''), '\s+'), lambda w: w <> '') AS words
  FROM addresses),
b AS (
  SELECT *,
         CASE WHEN len(words) > 0 THEN array_to_string(list_transform(words, lambda w: url_encode(w)), '+') END AS q,
         CASE WHEN way <> 'mapbox' THEN NULL
              WHEN coalesce(length(map_id), 0) > 0 THEN 'map_id'
              WHEN has_api_key THEN 'api_key' END AS mt
  FROM a),
c AS (
  SELECT *,
         CASE WHEN way NOT IN ('google', 'mapbox') THEN 'unsupported provider'
              WHEN q IS NULL THEN 'empty address'
              WHEN way = 'mapbox' AND mt IS NULL THEN 'no mapbox id or key' END AS error
  FROM b)
SELECT address_id, address, way,
       CASE WHEN error IS NULL THEN mt END AS mapbox_type,
       CASE WHEN error IS NULL THEN
         CASE WHEN way = 'google' THEN 'https://maps.googleapis.com/maps/api/geocode/json?address=' || q
              WHEN mt = 'map_id' THEN 'http://api.tiles.mapbox.com/v3/' || map_id || '/geocode/' || q || '.json'
              ELSE 'http://api.tiles.mapbox.com/v4/geocode/mapbox.places-v1/' || q || '.json' END
       END AS request_url,
       error
FROM c
"""

GEOCODE_COORDINATES_SQL = r"""
WITH l AS (
  SELECT request_url,
         arg_max(way, (fetched_at, response)) AS way,
         arg_max(mapbox_type, (fetched_at, response)) AS mapbox_type,
         arg_max(response, (fetched_at, response)) AS response
  FROM geocoder_responses GROUP BY request_url),
p AS (
  SELECT *, json_valid(response) AS ok,
         CASE WHEN way = 'google' THEN json_extract(CASE WHEN json_valid(response) THEN response END, '$.results[0].geometry.location.lat')
              WHEN mapbox_type = 'map_id' THEN json_extract(CASE WHEN json_valid(response) THEN response END, '$.results[0][0].lat')
              WHEN mapbox_type = 'api_key' THEN json_extract(CASE WHEN json_valid(response) THEN response END, '$.features[0].geometry.coordinates[1]')
         END AS jlat,
         CASE WHEN way = 'google' THEN json_extract(CASE WHEN json_valid(response) THEN response END, '$.results[0].geometry.location.lng')
              WHEN mapbox_type = 'map_id' THEN json_extract(CASE WHEN json_valid(response) THEN response END, '$.results[0][0].lon')
              WHEN mapbox_type = 'api_key' THEN json_extract(CASE WHEN json_valid(response) THEN response END, '$.features[0].geometry.coordinates[0]')
         END AS jlon
  FROM l),
e AS (
  SELECT *,
         CASE WHEN way IS NULL OR way NOT IN ('google', 'mapbox') THEN 'unsupported provider'
              WHEN way = 'mapbox' AND (mapbox_type IS NULL OR mapbox_type NOT IN ('map_id', 'api_key'))
                THEN 'unsupported type'
              WHEN NOT ok THEN 'unreadable response'
              WHEN jlat IS NULL OR jlon IS NULL
                   OR json_type(jlat) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   OR json_type(jlon) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'no result'
         END AS error
  FROM p)
SELECT request_url, way, mapbox_type,
       CASE WHEN error IS NULL THEN CAST(jlat AS DOUBLE) END AS lat,
       CASE WHEN error IS NULL THEN CAST(jlon AS DOUBLE) END AS lon,
       error
FROM e
"""
