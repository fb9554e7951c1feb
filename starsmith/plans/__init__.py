"""The sales warehouse: its three layers and the jobs that load, update and export them."""
