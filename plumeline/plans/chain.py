"""The detection chain as composable steps over a folder of tables.

``Chain`` reads the feeds of one folder and exposes every intermediate result of the
detection job (typed readings, calibrated readings, warnings, alerts, anomalies,
faults, status events) as DataFrames built on demand. The decoded readings and the
calibrated readings are staged once as Parquet in the shared checkpoint folder, since
every detector reads them (and their per-slice summaries read them again); a staging
is reused by later queries of the same session while the input files are unchanged.
The detectors above them are lazy plans that Spark optimises as a whole. ``network`` is the
prefix of another network's feed tables in the same folder, such as ``synced_``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators import calibration, detectors, status
from plumeline.params import DEFAULT, Params
from plumeline.session import apply_defaults, over_all_cores, stage
from plumeline.sources import feeds
from plumeline.sources.sinks import fingerprint


# Staged tables of this process, keyed by session, input files (with their sizes and
# modification times) and step; a changed input gets a fresh staging.
_STAGED: dict[tuple, DataFrame] = {}


class Chain:
    def __init__(self, spark: SparkSession, folder: str, params: Params = DEFAULT, network: str = ""):
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.params = params
        self.network = network

    def table(self, name: str) -> DataFrame:
        return feeds.read_table(self.spark, f"{self.folder}/{name}.parquet")

    # raw feeds
    @property
    def methane_feed(self) -> DataFrame:
        return self.table(f"{self.network}methane_feed")

    @property
    def temperature_feed(self) -> DataFrame:
        return self.table(f"{self.network}temperature_feed")

    # typed readings
    @property
    def methane(self) -> DataFrame:
        return feeds.methane_readings(self.methane_feed)

    @property
    def temperature(self) -> DataFrame:
        return feeds.temperature_readings(self.temperature_feed)

    def _staging(self, step: str, tables: tuple[str, ...]) -> tuple:
        return (self.spark.sparkContext.applicationId, step, self.params,
                tuple(fingerprint(self.spark, f"{self.folder}/{t}.parquet") for t in tables))

    def _staged(self, step: str, tables: tuple[str, ...], build) -> DataFrame:
        key = self._staging(step, tables)
        if key not in _STAGED:
            _STAGED[key] = stage(build(), step)
        return _STAGED[key]

    def _decoded(self, kind: str) -> DataFrame:
        """Every record of a feed decoded once: fields, reason, and the raw line of
        rejected records only (accepted ones are fully described by their fields)."""
        def build():
            decode = feeds.decode_methane_feed if kind == "methane" else feeds.decode_temperature_feed
            cols = feeds.METHANE_COLUMNS if kind == "methane" else feeds.TEMPERATURE_COLUMNS
            return decode(over_all_cores(self.table(f"{self.network}{kind}_feed"))).select(
                *cols, "arrival_ts", "reason", F.col("station_id").alias("first_station"),
                F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))
        return self._staged(f"decoded_{kind}", (f"{self.network}{kind}_feed",), build)

    @cached_property
    def decoded_methane(self) -> DataFrame:
        return self._decoded("methane")

    @cached_property
    def decoded_temperature(self) -> DataFrame:
        return self._decoded("temperature")

    @cached_property
    def staged_methane(self) -> DataFrame:
        return self.decoded_methane.where(F.col("reason").isNull()) \
            .select(*feeds.METHANE_COLUMNS, "arrival_ts")

    @cached_property
    def staged_temperature(self) -> DataFrame:
        return self.decoded_temperature.where(F.col("reason").isNull()) \
            .select(*feeds.TEMPERATURE_COLUMNS, "arrival_ts")

    # detection steps
    @property
    def _feeds(self) -> tuple[str, ...]:
        return tuple(f"{self.network}{kind}_feed" for kind in ("methane", "temperature"))

    @cached_property
    def calibrated(self) -> DataFrame:
        return self._staged("calibrated", self._feeds, lambda: calibration.calibrate(
            self.staged_methane, self.staged_temperature, self.params))

    def _readings(self, kind: str, *columns: str) -> DataFrame:
        """The accepted readings of a feed with these columns, from the decoded feed if it is staged."""
        feed, decoded = f"{self.network}{kind}_feed", f"decoded_{kind}"
        if self._staging(decoded, (feed,)) in _STAGED:
            return self._decoded(kind).where("reason IS NULL").select(*columns)
        decode = feeds.decode_methane_feed if kind == "methane" else feeds.decode_temperature_feed
        return self._staged("-".join((f"{kind}_readings", *columns)), (feed,), lambda: decode(
            over_all_cores(self.table(feed))).where("reason IS NULL").select(*columns))

    def calibrated_for(self, *columns: str) -> DataFrame:
        """The calibrated readings with these columns only, for a single reader.

        The other columns, such as the long lists of neighbours, are then never sorted or
        written, not even when the feeds are decoded. If the readings are staged already, it
        reads those.
        """
        if self._staging("calibrated", self._feeds) in _STAGED:
            return self.calibrated.select(*columns)
        needed = {*columns, "station_id", "group_id", "ts", "concentration", "seq"}
        methane = self._readings("methane", *(c for c in feeds.METHANE_COLUMNS if c in needed))
        temperature = self._readings("temperature", "station_id", "group_id", "ts", "temperature", "seq")
        return calibration.calibrate(methane, temperature, self.params).select(*columns)

    @property
    def warnings(self) -> DataFrame:
        return detectors.leak_warnings(self.calibrated, self.params)

    @property
    def alerts(self) -> DataFrame:
        return detectors.leak_alerts(self.warnings, self.params)

    @property
    def uncorroborated(self) -> DataFrame:
        return detectors.uncorroborated_warnings(self.warnings, self.params)

    def anomalies(self, mode: str = "own") -> DataFrame:
        return detectors.anomalous_readings(self.calibrated, self.params, mode)

    def faults(self, mode: str = "own") -> DataFrame:
        return detectors.faulty_sensors(self.anomalies(mode), self.params)

    @property
    def events(self) -> DataFrame:
        return status.status_events(self.alerts, self.faults("own"))


class ReadingsChain(Chain):
    """The same chain over readings that are already typed (e.g. archive files)."""

    def __init__(self, spark: SparkSession, methane: DataFrame, temperature: DataFrame,
                 params: Params = DEFAULT):
        apply_defaults(spark)
        self.spark = spark
        self.folder = ""
        self.params = params
        self._methane = methane
        self._temperature = temperature

    @cached_property
    def methane(self) -> DataFrame:
        return self._methane

    @cached_property
    def temperature(self) -> DataFrame:
        return self._temperature

    @cached_property
    def staged_methane(self) -> DataFrame:
        return self._methane

    @cached_property
    def staged_temperature(self) -> DataFrame:
        return self._temperature

    @cached_property
    def calibrated(self) -> DataFrame:
        return stage(calibration.calibrate(self._methane, self._temperature, self.params),
                     "calibrated")
