FROM $turnover
