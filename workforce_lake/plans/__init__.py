"""Jobs and reports: the lake layers (bronze, silver, gold, serving) and the analyses over them."""
