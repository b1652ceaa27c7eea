"""Jobs of the warehouse: silver entities, history, star schema, reports,
audits and checks, each a function of DataFrames."""
