"""Pipeline stages. Each reads the stored output of upstream stages, so it can run on its own."""
