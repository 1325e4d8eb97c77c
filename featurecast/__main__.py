from featurecast.cli import main

main()
