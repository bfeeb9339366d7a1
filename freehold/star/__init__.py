"""The star schema: dimensions, the sales fact table, USD conversion and the reporting marts."""
