"""Load plans: batch jobs that load landed files into staging, the star schema and the published marts."""
