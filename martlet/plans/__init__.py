"""End-to-end jobs: store the feature table, run and export the reports,
compare snapshots and refresh the stored table incrementally."""
