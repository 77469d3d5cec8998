"""Traffic reports.

Reports are built on *observations* (`roadflow.operators.dedup.observations`): measured speeds
deduplicated across polls.
"""
