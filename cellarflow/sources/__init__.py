"""Sources and sinks: Parquet tables, versioned warehouse tables, census JSON responses and the sales feed."""
