-- uses: labelled_reports
SELECT * EXCLUDE (source) FROM labelled_reports WHERE source = 'landing'
