"""SSH honeypot log analytics on Apache Spark.

The library turns raw JSON Lines events written by SSH honeypot sensors into
deduplicated ``sessions``, ``login_attempts`` and ``commands`` tables, enriches
source addresses with geolocation answers, and reports activity, credentials,
commands, ATT&CK techniques, traffic spikes and coordinated fleets.  Every
operator is a lazy ``DataFrame -> DataFrame`` function; only the functions in
``honeytrail.plans`` and ``honeytrail.streaming`` read or write storage.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
