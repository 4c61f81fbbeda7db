"""Report jobs: each takes a Spark session and a data folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the raw
tables of the folder, derive the event tables lazily (:class:`LogTables`)
and apply one operator; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from honeytrail.operators import approx, behaviour, bursts, campaigns, events, geo, graph, locations, networks, reports, scripts, sequences, techniques
from honeytrail.plans.sources import LogTables


def _t(spark: SparkSession, folder: str) -> LogTables:
    return LogTables(spark, folder)


# Parsing and event tables


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).parsed


def skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    from honeytrail.sources import skipped_lines as skipped

    return skipped(_t(spark, folder).lines)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return events.ingest_report(_t(spark, folder).parsed)


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.route_events(_t(spark, folder).events)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_type_counts(_t(spark, folder).events)


def session_opens(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).opens


def build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).sessions


def login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).logins


def command_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).commands


def orphan_closes(spark: SparkSession, folder: str) -> DataFrame:
    return events.orphan_closes(_t(spark, folder).session_events)


def orphan_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return events.orphan_activity(t.opens, t.logins, t.commands)


def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return events.dedup_report(t.events, t.opens, t.logins, t.commands)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return events.table_counts(t.sessions, t.logins, t.commands)


# Geolocation


def normalize_geo(spark: SparkSession, folder: str) -> DataFrame:
    return geo.normalize_geo(_t(spark, folder).responses)


def resolved_geo(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).ip_geo


def upsert_geo(spark: SparkSession, folder: str, cutoff: str = "2026-03-03T00:00:00Z") -> DataFrame:
    """Stored table from answers before ``cutoff``, updated with the answers from it on."""
    from pyspark.sql import functions as F

    normalized = geo.normalize_geo(_t(spark, folder).responses)
    cut = F.lit(cutoff).cast("timestamp")
    stored = geo.latest_geo(normalized.filter(F.col("fetched_at") < cut))
    return geo.upsert_geo(stored, normalized.filter(F.col("fetched_at") >= cut))


def pending_ips(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geo.pending_ips(t.sessions, t.ip_geo)


def sessions_with_geo(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).located_sessions


def enrichment_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geo.enrichment_report(t.sessions, t.responses)


def geo_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geo_retry_list(_t(spark, folder).responses)


def geo_changes(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geo_changes(geo.normalize_geo(_t(spark, folder).responses))


def geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geo.geo_coverage(t.sessions, t.ip_geo)


# Dashboard reports


def attempts_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attempts_over_time(_t(spark, folder).logins)


def sessions_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sessions_by_hour(_t(spark, folder).sessions)


def sessions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sessions_by_day(_t(spark, folder).sessions)


def summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.summary(t.sessions, t.logins)


def hosting_split(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.hosting_split(t.sessions, t.ip_geo)


def hosting_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hosting_share(hosting_split(spark, folder))


def top_ips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_ips(_t(spark, folder).sessions)


def top_credentials(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_credentials(_t(spark, folder).logins)


def top_usernames(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_usernames(_t(spark, folder).logins)


def top_passwords(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_passwords(_t(spark, folder).logins)


def top_commands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_commands(_t(spark, folder).commands)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_countries(t.sessions, t.ip_geo)


def top_orgs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_orgs(t.sessions, t.ip_geo)


def ip_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.ip_activity(t.sessions, t.logins, t.commands)


def credential_spraying(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.credential_spraying(t.sessions, t.logins)


def session_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return behaviour.session_detail(t.sessions, t.logins, t.commands, t.rules, t.ip_geo)


# Techniques


def tag_commands(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return techniques.tag_commands(t.commands, t.rules)


def technique_summary(spark: SparkSession, folder: str) -> DataFrame:
    return techniques.technique_summary(tag_commands(spark, folder))


def known_credential_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return techniques.known_credential_hits(t.logins, t.credential_lists)


def recon_scripts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return techniques.recon_scripts(t.commands, t.rules)


def technique_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return techniques.technique_by_day(t.commands, t.rules)


def technique_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return techniques.technique_by_country(t.located_sessions, t.commands, t.rules)


def new_commands_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return techniques.new_commands_per_day(_t(spark, folder).commands)


# Campaigns and time series


def org_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return campaigns.org_profile(t.sessions, t.ip_geo)


def fleet_tiers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return campaigns.fleet_tiers(t.sessions, t.ip_geo)


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.first_seen(_t(spark, folder).sessions)


def new_ips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.new_ips_per_day(first_seen(spark, folder))


def spike_days(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.spike_days(_t(spark, folder).logins)


def spike_sources(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return campaigns.spike_sources(t.sessions, t.ip_geo, campaigns.spike_days(t.logins))


def densest_window(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.densest_window(_t(spark, folder).logins)


def collection_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return campaigns.collection_overview(t.sessions, t.ip_geo)


def hourly_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.hourly_counts(_t(spark, folder).logins)


def country_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return campaigns.country_daily_sessions(t.sessions, t.ip_geo)


# Approximate answers


def approx_unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_ips(_t(spark, folder).sessions)


def approx_unique_credential_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_credential_pairs(_t(spark, folder).logins)


def approx_daily_unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_unique_ips(_t(spark, folder).sessions)


def approx_top_commands(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_commands(_t(spark, folder).commands)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_duration_quantiles(_t(spark, folder).sessions)


# Graphs and behaviour


def campaign_components(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return graph.campaign_components(t.sessions, t.commands, t.rules)


def credential_overlap_components(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return graph.credential_overlap_components(t.sessions, t.logins)


def ip_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return behaviour.ip_behaviour_clusters(t.sessions, t.logins, t.commands, t.rules)


def traffic_anomaly_hours(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return behaviour.traffic_anomaly_hours(t.sessions, t.logins)


def session_automation_score(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.session_automation_score(_t(spark, folder).commands)


def script_families(spark: SparkSession, folder: str) -> DataFrame:
    return scripts.script_families(_t(spark, folder).commands)


def technique_sequences(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sequences.technique_sequences(techniques.tag_commands(t.commands, t.rules))


# Places and times


def neighbour_geo(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return locations.neighbour_geo(geo.pending_ips(t.sessions, t.ip_geo), t.ip_geo)


def geo_at_session_time(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return locations.geo_at_session_time(t.sessions, geo.normalize_geo(t.responses))


def heavy_networks(spark: SparkSession, folder: str) -> DataFrame:
    return networks.heavy_networks(_t(spark, folder).sessions)


def attack_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return bursts.attack_bursts(_t(spark, folder).sessions)
