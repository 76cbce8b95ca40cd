SELECT * REPLACE ([
    {hour_label: label, reading: nullif([e.reading FOR e IN temperature IF e.hour_label = label][-1], 'NaN')}
    FOR label IN list_sort(list_distinct([e.hour_label FOR e IN temperature]))
] AS temperature)
FROM stored_daily
