"""Jobs over the shop tables: suites, history reports, layers and profiles."""
