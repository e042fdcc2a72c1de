SELECT class_rank, atc_description, report_count FROM yearly_top_classes WHERE cutoff_year = 2024
