"""The star schema: validating and cleaning reports, and loading dimensions, facts and the daily aggregate."""
