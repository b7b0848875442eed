"""End-to-end pipelines built from sources, operators and sinks: syncs, migrations and cursors."""
