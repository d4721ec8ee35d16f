"""Connected and strongly connected components of graphs stored as edge DataFrames."""
