"""Raw answers of registries, as crawls saved them: channel listings, release details and public keys.

An answer is usable when its status is 200 to 299 and its body is what its path
promises.  Everything else is reported by :func:`unusable_responses`.  A later
answer replaces an earlier one (``fetched_at``, then ``response_id``), so repeated
rows and their order change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.functions.idents import blank, ident_text, release_time

API = "/v1/depot"
PAGE_PATH = rf"^{API}/channels/([^/]+)/([^/]+)/pkgs\?range=[0-9]+$"
DETAIL_PATH = rf"^{API}/pkgs/.+$"
KEYS_PATH = rf"^{API}/origins/([^/]+)/keys$"
KEY_LOCATION = r"^/origins/([^/]+)/keys/([^/]+)$"

IDENT = "struct<origin:string,name:string,version:string,release:string>"
PAGE = f"struct<total_count:long,data:array<{IDENT}>,_broken:string>"
#: Nested parts are read as JSON texts first, so that an odd one does not spoil the others.
DETAIL = "struct<ident:string,target:string,package_type:string,channels:string,tdeps:string,build_tdeps:string,_broken:string>"
STRICT = {"columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false"}
PARTS = ["origin", "name", "version", "release"]


def _json_object(schema: str) -> Column:
    """The body as ``schema``; null unless it is one whole JSON object."""
    parsed = F.from_json("body", schema, STRICT)
    return F.when(F.ltrim("body").startswith("{") & parsed["_broken"].isNull(), parsed)


def _detail() -> Column:
    """The body as a release detail; null unless it is a JSON object.

    ``channels`` and dependency lists that are no arrays are null; an entry that names no
    release has null parts, and still counts.
    """
    raw = _json_object(DETAIL)

    def entries(name: str) -> Column:
        return F.from_json(raw[name], "array<string>")

    return F.when(raw.isNotNull(), F.struct(
        F.from_json(raw["ident"], IDENT).alias("ident"), raw["target"].alias("target"), raw["package_type"].alias("package_type"),
        entries("channels").alias("channels"),
        *[F.transform(entries(n), lambda entry: F.from_json(entry, IDENT)).alias(n) for n in ("tdeps", "build_tdeps")],
    ))


def _key_list() -> Column:
    """The body's array elements as JSON texts; null unless it is one whole JSON array."""
    return F.when(F.ltrim("body").startswith("["), F.from_json("body", "array<string>", STRICT))


def _good() -> Column:
    return F.col("status").between(200, 299)


def _page_usable(page: Column) -> Column:
    return page["total_count"].isNotNull() & page["data"].isNotNull()


def _detail_usable(detail: Column) -> Column:
    return ~F.greatest(blank(detail["target"]), *[blank(detail["ident"][p]) for p in PARTS])


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Listing, detail and key-listing answers that cannot be loaded, with the first reason that applies."""
    path = F.col("path")
    page, detail = _json_object(PAGE), _detail()
    unread = (
        F.when(path.rlike(PAGE_PATH), F.when(page.isNull(), "not_json").when(~_page_usable(page), "no_listing"))
        .when(path.rlike(DETAIL_PATH), F.when(detail.isNull(), "not_json").when(~_detail_usable(detail), "no_ident_or_target"))
        .when(path.rlike(KEYS_PATH), F.when(_key_list().isNull(), "not_json"))
    )
    known = path.rlike(PAGE_PATH) | path.rlike(DETAIL_PATH) | path.rlike(KEYS_PATH)
    return (
        responses.where(known)
        .select("response_id", "crawl_id", "registry", "path", "status", "fetched_at", F.when(~_good(), "http_error").otherwise(unread).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["response_id"])
    )


def crawled_releases(responses: DataFrame) -> DataFrame:
    """The latest usable detail of every (registry, ident): target, type, channels and dependency lists."""
    details = (
        responses.where(F.col("path").startswith(f"{API}/pkgs/") & _good())
        .select("registry", "fetched_at", "response_id", _detail().alias("detail"))
        .where(_detail_usable(F.col("detail")))
    )
    fields = ["target", "package_type", "channels", "tdeps", "build_tdeps"]
    key = ["registry", *PARTS]
    latest = F.max(F.struct("fetched_at", "response_id", *[F.col(f"detail.{f}").alias(f) for f in fields])).alias("latest")
    return (
        details.select("*", *[F.col(f"detail.ident.{p}").alias(p) for p in PARTS])
        .groupBy(*key).agg(latest)
        .select(*key, ident_text().alias("ident"), "latest.*")
    )


def crawled_listings(responses: DataFrame) -> DataFrame:
    """The standing pages of every listing, with whether the listing is complete.

    A listing is the pages of one crawl, origin and channel.  It is complete when its
    entries number the greatest total that its pages report.
    """
    listing = ["crawl_id", "registry", "origin", "channel"]
    pages = (
        responses.where(F.col("path").startswith(f"{API}/channels/") & F.col("path").rlike(PAGE_PATH) & _good())
        .select("crawl_id", "registry", "path", "fetched_at", "response_id", _json_object(PAGE).alias("page"))
        .where(_page_usable(F.col("page")))
        .groupBy("crawl_id", "registry", "path")
        .agg(F.max(F.struct("fetched_at", "response_id", "page.total_count", "page.data")).alias("last"))
        .select(
            "crawl_id", "registry", F.regexp_extract("path", PAGE_PATH, 1).alias("origin"),
            F.regexp_extract("path", PAGE_PATH, 2).alias("channel"), "last.total_count", "last.data",
        )
    )
    sizes = pages.groupBy(*listing).agg(F.sum(F.size("data")).alias("entries"), F.max("total_count").alias("total"))
    return pages.join(sizes.withColumn("complete", F.col("entries") == F.col("total")), listing)


def incomplete_crawls(listings: DataFrame) -> DataFrame:
    """Listings that are not loaded: how many entries they have, and how many were reported."""
    return listings.where(~F.col("complete")).select("crawl_id", "registry", "origin", "channel", "entries", "total").distinct()


def crawl_to_catalog(listings: DataFrame, releases: DataFrame) -> DataFrame:
    """Every release that complete listings name in a channel, with its detail if one was fetched."""
    listed = (
        listings.where("complete")
        .select("registry", "channel", F.explode("data").alias("d"))
        .select("registry", "channel", ident_text(*[F.col(f"d.{p}") for p in PARTS]).alias("ident"))
        .where(F.col("ident").isNotNull())
        .distinct()
    )
    details = releases.select(
        "registry", "ident", "target", "package_type", F.lit(True).alias("found"),
        *[F.coalesce(F.array_size(c), F.lit(0)).cast("long").alias(n) for c, n in (("tdeps", "runtime_deps"), ("build_tdeps", "build_deps"))],
    )
    return listed.join(details, ["registry", "ident"], "left").select(
        "registry", "channel", "ident", F.coalesce("found", F.lit(False)).alias("found"),
        "target", "package_type", "runtime_deps", "build_deps",
    )


def collect_origin_keys(responses: DataFrame) -> DataFrame:
    """Every public key revision that a registry lists, and whether its key file arrived intact.

    A key file has four lines: a fixed mark, ``<origin>-<revision>``, an empty one and 32
    bytes in base64.  ``key_text`` is the latest intact file.
    """
    key = ["registry", "origin", "revision"]
    good = responses.where(F.col("path").startswith(f"{API}/origins/") & _good())
    listed = (
        good.where(F.col("path").rlike(KEYS_PATH))
        .select("registry", F.explode(_key_list()).alias("entry"))
        .select("registry", F.get_json_object("entry", "$.location").alias("location"))
        .where(F.col("location").rlike(KEY_LOCATION))
        .select("registry", *[F.regexp_extract("location", KEY_LOCATION, i).alias(c) for i, c in ((1, "origin"), (2, "revision"))])
        .distinct()
    )
    location = F.substr("path", F.lit(len(API) + 1))
    lines = F.split(F.regexp_replace("body", r"\n\z", ""), "\n", -1)
    intact = (
        (F.size(lines) == 4) & (F.get(lines, F.lit(0)) == "SIG-PUB-1") & (F.get(lines, F.lit(1)) == F.concat_ws("-", "origin", "revision"))
        & (F.get(lines, F.lit(2)) == "") & F.get(lines, F.lit(3)).rlike(r"^[A-Za-z0-9+/]{43}=\z")
    )
    files = (
        good.where(location.rlike(KEY_LOCATION))
        .select("registry", "fetched_at", "response_id", "body", *[F.regexp_extract(location, KEY_LOCATION, i).alias(c) for i, c in ((1, "origin"), (2, "revision"))])
        .groupBy(*key)
        .agg(F.max(F.when(intact, F.struct("fetched_at", "response_id", "body"))).alias("best"), F.lit(True).alias("fetched"))
    )
    status = F.when(F.col("best").isNotNull(), "ok").when(F.col("fetched"), "damaged").otherwise("missing")
    return listed.join(files, key, "left").select(
        *key, release_time("revision").alias("created_at"), status.alias("status"), F.col("best.body").alias("key_text")
    )
