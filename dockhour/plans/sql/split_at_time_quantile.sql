SELECT *, if(time_hour < cut_ridge, 'train', 'test') AS split_ridge,
       if(time_hour < cut_boosting, 'train', 'test') AS split_boosting
FROM (SELECT station_id, time_hour, (SELECT cut_ridge FROM time_cuts) AS cut_ridge,
             (SELECT cut_boosting FROM time_cuts) AS cut_boosting
      FROM panel)
