"""Writers: staging and fact tables, the KPI bundle and pt-BR CSV files."""
