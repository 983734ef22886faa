"""tarmac: PySpark jobs for travel-advertising feeds.

Hourly ad-server deliveries become an audited daily fact; full snapshot
archives become history-keeping dimensions; agency opt-in rule files become
agency x vendor state; partner extracts are written per reseller and carrier.
See the README for the jobs and how to run them.
"""
