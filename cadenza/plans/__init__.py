"""Jobs of the music dataflow, each a composition of operators over DataFrames."""
